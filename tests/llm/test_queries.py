"""The document queries and the pipeline as a whole, on made-up folders: digests and folds against plain code."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest

from tripline.llm import license_scan, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "assign": re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Prose of invented words, copies, shared passages and made-up credentials."""
    r = random.Random(9)
    vocabulary = ["".join(r.choice("aeiourstlnmdc") for _ in range(r.randint(2, 8))) for _ in range(700)]
    prose = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    passage = prose(60)
    out = [None, "", " \n", "one", prose(15_000)] + [prose(r.randint(20, 200)) for _ in range(30)]
    out += [f"{prose(30)} {passage} {prose(r.randint(0, 30))}" for _ in range(6)]
    out += [f'{prose(20)} password = "{r.randbytes(9).hex()}" {prose(10)} AKIA{"Q7" * 8} {r.randbytes(20).hex()}' for _ in range(4)]
    return dict(zip(r.sample(range(5000), len(out) + 4), out + out[6:10]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_secrets(spark, folder, texts):
    for r in queries.found_secrets(spark, folder).collect():
        text, spans = texts[r["doc_id"]] or "", []
        for order, (kind, pattern) in enumerate(KINDS.items()):
            for m in pattern.finditer(text):
                if len(m[1] if kind == "assign" else m[0]) >= LEAST[kind]:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        base = [s[2] for s in sorted(spans)]
        assert r["base_sha256"] == sha(",".join(base).encode()) and set(base) <= set(r["spans"].split(",")) | {""}
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(b.startswith(k) for b in base) for k in KINDS]


def test_repeated_passages(spark, folder, texts):
    first = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        for n in range(len(words) - 12):
            first.setdefault(tuple(words[n : n + 13]), i)
    found = queries.repeated_passages(spark, folder).collect()
    assert len(found) == len(texts) and sum(r["n_removed"] > 0 for r in found) >= 9
    for r in found:
        words, gone = WORD.findall(texts[r["doc_id"]] or ""), set()
        for n in range(len(words) - 12):
            if first[tuple(words[n : n + 13])] < r["doc_id"]:
                gone |= set(range(n, n + 13))
        kept = " ".join(w for n, w in enumerate(words) if n not in gone)
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(words), len(gone), sha(kept.encode()))


def test_encoded_texts(spark, folder, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for r in queries.encoded_texts(spark, folder).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        want = (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(library.decode(ids, skip_special_tokens=False).encode()))
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == want


def test_held_out_folds(spark, folder, texts):
    fold = lambda i, folds: zlib.crc32(str(i).encode()) % folds == 2
    found = {r["doc_id"]: r["held_out"] for r in queries.language_model_scores(spark, folder).collect()}
    assert found == {i: fold(i, 7) for i in texts}


def test_pipeline(spark, folder, texts, tokenizer_dir):
    """Without labels every document is judged good; copies go, passages and secrets are cut, and all tokens are packed."""
    import corpus_pipeline

    found = corpus_pipeline.run(spark, folder).collect()
    left = defaultdict(list)
    for i in sorted(texts):
        left[tuple(WORD.findall((texts[i] or "").lower()))].append(i)
    kept = {i for words, ids in left.items() for i in (ids if not words else ids[:1])}
    assert {r["doc_id"] for r in found} == {i for i in kept}
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for rows in places.values():
        rows.sort()
        assert [at for at, _ in rows] == [sum(n for _, n in rows[:k]) for k in range(len(rows))] and sum(n for _, n in rows) <= 1024


def test_many_license_notices_take_seconds():
    text = "Released under the MIT License. " * 20_000
    found = license_scan.matches(text, license_scan.Templates())
    assert len(found) == 20_000
