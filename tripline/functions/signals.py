"""Column expressions for the JSON payload and the reading-validity rules.

All of it is built-in Spark SQL, so it runs inside whole-stage code
generation; the payload is parsed once per packet for all seven signals and
each numeric signal's text is matched once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.params import (
    MAX_MILEAGE_STEP,
    MAX_VALID_MILEAGE,
    NUMERIC_SIGNALS,
    SIGNAL_KEYS,
    TEXT_SIGNALS,
)

# Every signal is read as text first: a number sent as a JSON string would
# otherwise turn into null under a numeric schema.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(SIGNAL_KEYS[name], T.StringType()) for name in NUMERIC_SIGNALS + TEXT_SIGNALS]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    # NaN / Infinity without quotes are not JSON; such payloads are bad_json.
    "allowNonNumericNumbers": "false",
}

# Text of a decimal number: optional sign, digits with optional point, or a
# point followed by digits, optional exponent; white space around it allowed.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A coordinate's key in the payload up to its value; JSON may write any character as an escape.
_TEXT_KEY = r'"(?:%s)"\s*:\s*' % "|".join(
    "".join(rf"(?:{c}|\\u{ord(c):04x})" for c in SIGNAL_KEYS[name]) for name in TEXT_SIGNALS
)
_MARK = "'"


def parse_marked(data: Column) -> Column:
    """Two structs of the raw texts of the seven signal keys: as they are, and with quoted coordinates marked.

    Null, or null in the first place, if the payload is not one JSON object.
    The parser stops at the end of the first value, so the payload is read as
    the first of exactly two array elements: text after the object then breaks
    the array or its length. A repeated key yields its last value; nested
    objects and arrays come back as their JSON text. The second element is the
    payload again, with `_MARK` before the text of each quoted coordinate, if a
    coordinate may read like a JSON literal, object or array; else it is empty.
    """
    unclear = data.rlike(_TEXT_KEY + r'"?[tf{\[\\]')
    marked = F.when(unclear, F.regexp_replace(data, _TEXT_KEY + '"', "$0" + _MARK)).otherwise("{}")
    pair = F.from_json(F.concat(F.lit("["), data, F.lit(","), marked, F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), _JSON_OPTIONS)
    return F.get(F.filter(F.array(pair), lambda x: F.size(x) == 2), F.lit(0))


def parse_payload(data: Column) -> Column:
    """Struct of the raw texts of the seven signal keys; null if the payload is not one JSON object."""
    return F.get(parse_marked(data), F.lit(0))


def numeric_text(raw: Column) -> Column:
    """The decimal number inside a signal text; '' when the text is not one."""
    return F.regexp_extract(raw, _DECIMAL, 1)


def numeric_signal(raw: Column, txt: Column) -> Column:
    """Double of a signal text; null for a missing key, JSON null, 'NaN' or other text.

    `txt` is `numeric_text(raw)`, computed once per signal by the caller.
    """
    return F.when(raw.isNotNull() & (txt != ""), txt.try_cast("double"))


def numeric_signal_bad(raw: Column, txt: Column) -> Column:
    """True when the key holds something that is neither a number, a numeric string nor 'NaN'."""
    return raw.isNotNull() & (txt == "") & (F.trim(raw) != "NaN")


def text_signal(raw: Column, marked: Column) -> Column:
    """A coordinate: a JSON string unchanged, a number as its decimal text, else null.

    `from_json` gives the text of a JSON string and the JSON text of any other
    value. The text alone is ambiguous only when it reads like a JSON literal,
    object or array; then the mark in `marked` tells that it is a string."""
    ambiguous = raw.isin("true", "false") | raw.startswith("{") | raw.startswith("[")
    return F.when(~ambiguous | marked.startswith(_MARK), raw)


def payload_status(data: Column, parsed: Column, texts: dict[str, Column]) -> Column:
    """'null_data', 'empty', 'bad_json', 'bad_signal' or 'ok' for a payload.

    `texts` maps each numeric signal to its `numeric_text`.
    """
    bad_signal = None
    for name in NUMERIC_SIGNALS:
        cond = numeric_signal_bad(parsed[SIGNAL_KEYS[name]], texts[name])
        bad_signal = cond if bad_signal is None else (bad_signal | cond)
    return (
        F.when(data.isNull(), "null_data")
        .when(data.isin("", "{}"), "empty")
        .when(parsed.isNull(), "bad_json")
        .when(bad_signal, "bad_signal")
        .otherwise("ok")
    )


def decoded_signals(parsed: Column, marked: Column, status: Column, texts: dict[str, Column]) -> list[Column]:
    """The seven signal columns, null unless the payload status is 'ok'."""
    ok = status == "ok"
    cols = []
    for name in NUMERIC_SIGNALS:
        cols.append(F.when(ok, numeric_signal(parsed[SIGNAL_KEYS[name]], texts[name])).alias(name))
    for name in TEXT_SIGNALS:
        key = SIGNAL_KEYS[name]
        cols.append(F.when(ok, text_signal(parsed[key], marked[key])).alias(name))
    return cols


# ---- reading validity -------------------------------------------------------


def valid_mileage(mileage: Column) -> Column:
    """Odometer reading if usable: not null, not 0, at most 1,000,000 (negatives pass)."""
    return F.when(mileage.isNotNull() & (mileage != 0) & (mileage <= MAX_VALID_MILEAGE), mileage)


def counted_step(d: Column) -> Column:
    """An odometer step counts towards mileage only inside (0, 30)."""
    return (d > 0) & (d < MAX_MILEAGE_STEP)


def valid_tank(level: Column, cap: Column) -> Column:
    """Tank reading if usable: not null, not 0, and not above the cap when there is one."""
    return level.isNotNull() & (level != 0) & (cap.isNull() | (level <= cap))


def valid_power(power: Column) -> Column:
    return power.isNotNull() & (power != 0)
