"""Language-model scores from a log-frequency Bloom filter.

The filter holds no counts but statements "this n-gram occurs at least 2^q
times": an n-gram is entered once for each q up to its count's logarithm, and
its count is read back by asking for one q after another. All words and word
pairs of the training texts are entered. The filter grows with the corpus and is never in one place: each task makes
the region of the n-grams that are dealt to it and asks it for those that the
texts have; the answers go back to the texts, slice by slice. Whatever stands before, the
probabilities of all next tokens add up to 1 at most, but for n-grams that the
filter takes for known ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.words import MIX, WordHashes, block_count, dealt, finish, text_slices, unpacked, word_hashes
from tripline.session import checkpoint_root

TEXT_END = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=1))
PROBES = 5
BITS = 8
PAIR_WEIGHT = 0.35


def tokens_of(part: pd.DataFrame, known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text followed by the end token, and where each text begins."""
    words, at = word_hashes(part["text"], known, lower=True)
    return np.insert(words, at[1:], TEXT_END), at + np.arange(len(at))


def distinct_words(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, the commonest first, and each token's place among them."""
    words, at, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-uses, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return words[order], place[at]


def distinct_pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of both words of each distinct pair, and each token's pair: the one that it ends.

    The last token ends a text, so it also stands before the first one."""
    n = int(at.max()) + 1
    pairs, pair_at = np.unique(np.roll(at, 1) * n + at, return_inverse=True)
    return pairs // n, pairs % n, pair_at


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before it."""
    return finish((before ^ (before >> np.uint64(31))) * MIX + words)


def packed_pairs(pairs: np.ndarray) -> bytes:
    """The high six bytes of each hash; the low ones have served to choose the block."""
    return np.ascontiguousarray(pairs, "<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_pairs(column: pd.Series) -> np.ndarray:
    high = unpacked(column, np.uint8).reshape(-1, 6)
    out = np.zeros((len(high), 8), np.uint8)
    out[:, 2:] = high
    return out.view("<u8").ravel().astype(np.uint64)


def planes(numbers: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next ones: small numbers compress well."""
    return np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def bit_places(grams: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    mixed = finish(grams + np.uint64((2 * (64 * level + probe) + 1) * 0x9E3779B97F4A7C15 % 2**64))
    return (mixed % np.uint64(bits)).astype(np.int64)


def region(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The part of the filter for these n-grams, with the same number of bits for each entry however many there are."""
    levels = np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64)
    out = np.zeros(int((levels + 1).sum()) * BITS // 8 + 8, np.uint8)
    for level in range(int(levels.max(initial=-1)) + 1):
        chosen = grams[levels >= level]
        for probe in range(PROBES):
            at = bit_places(chosen, level, probe, 8 * len(out))
            np.bitwise_or.at(out, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
    return out


def levels_in(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How many levels of a region each n-gram is found in, 0 if it was not entered."""
    out = np.zeros(len(grams), np.uint8)
    left = np.arange(len(grams))
    for level in range(63):
        for probe in range(PROBES):
            at = bit_places(grams[left], level, probe, 8 * len(bits))
            left = left[(bits[at >> 3] >> (at & 7)) & 1 == 1]
        if not len(left):
            break
        out[left] = level + 1
    return out


def counts_of(levels: np.ndarray) -> np.ndarray:
    """About how often n-grams of these levels occur: the middle of the counts with that logarithm."""
    return np.where(levels > 0, (3 * 2.0 ** (levels.astype(np.int64) - 1) - 1) / 2, 0.0)


def pair_shares(pair_levels: np.ndarray, word_levels: np.ndarray) -> np.ndarray:
    """How much of a word's occurrences a pair that begins with it makes up, at least.

    The least count of the pair's level over the greatest of the word's: so the shares of all pairs of a word,
    which together occur as often as it does, never add up to more than 1."""
    least = np.where(pair_levels > 0, 2.0 ** (pair_levels.astype(np.int64) - 1), 0.0)
    return np.minimum(least / (2.0 ** np.maximum(word_levels, 1).astype(np.int64) - 1), 1.0)


def slice_name(part: pd.DataFrame) -> int:
    ids, keys = part["doc_id"].to_numpy(np.int64).tobytes(), part["key"].to_numpy(np.int64).tobytes()
    return xxhash.xxh3_64_intdigest(ids + keys) - 2**63


def deal_grams(part: pd.DataFrame, known: WordHashes, blocks: int) -> pd.DataFrame:
    """A slice's distinct words and word pairs, and how often its training texts have them, by block."""
    tokens, starts = tokens_of(part, known)
    training = np.repeat(part["training"].to_numpy(bool), np.diff(starts))
    words, at = distinct_words(tokens)
    before, after, pair_at = distinct_pairs(at)
    pairs = pair_hashes(words[before], words[after])
    learned, pair_learned = np.bincount(at[training], minlength=len(words)), np.bincount(pair_at[training], minlength=len(pairs))
    of_word, of_pair = dict(dealt(words % np.uint64(blocks), blocks)), dict(dealt(pairs % np.uint64(blocks), blocks))
    none, name, rows = np.zeros(0, np.int64), slice_name(part), []
    for block in sorted(of_word.keys() | of_pair.keys()):
        w, p = of_word.get(block, none), of_pair.get(block, none)
        rows.append((block, name, words[w].tobytes(), planes(learned[w]), packed_pairs(pairs[p]), planes(pair_learned[p])))
    return pd.DataFrame(rows, columns=["block", "slice", "words", "learned", "pairs", "pair_learned"])


def place_tokens(part: pd.DataFrame, known: WordHashes, blocks: int) -> pd.DataFrame:
    """A slice's texts as places in its distinct words, and the blocks that know those words and their pairs."""
    tokens, starts = tokens_of(part, known)
    words, at = distinct_words(tokens)
    before, after, _ = distinct_pairs(at)
    kind = np.min_scalar_type(blocks)
    homes = [(x % np.uint64(blocks)).astype(kind).tobytes() for x in (words, pair_hashes(words[before], words[after]))]
    row = (slice_name(part), part["doc_id"].to_numpy(np.int64).tobytes(), part["training"].to_numpy(bool).tobytes(), planes(starts), planes(at), *homes)
    return pd.DataFrame([row], columns=["slice", "ids", "training", "starts", "places", "word_homes", "pair_homes"])


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, their total counts, and the place of each given one among them."""
    distinct, at = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64), at


def tally(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """For one block: what its filter region answers each slice, exact word totals, and in the first row the block's sums."""
    counts = [np.concatenate([from_planes(x) for x in group[c]]) for c in ("learned", "pair_learned")]
    words, totals, at = summed(unpacked(group["words"], np.uint64), counts[0])
    pairs, pair_totals, pair_at = summed(unpacked_pairs(group["pairs"]), counts[1])
    learned, paired = totals > 0, pair_totals > 0
    bits = region(np.concatenate([words[learned], pairs[paired]]), np.concatenate([totals[learned], pair_totals[paired]]))
    levels, pair_levels = levels_in(bits, words), levels_in(bits, pairs)
    rows, w, p = [], 0, 0
    for name, own, own_pairs in zip(group["slice"], group["words"], group["pairs"]):
        mine, w = at[w : w + len(own) // 8], w + len(own) // 8
        my_pairs, p = pair_at[p : p + len(own_pairs) // 6], p + len(own_pairs) // 6
        rows.append((key[0], name, planes(totals[mine]), levels[mine].tobytes(), pair_levels[my_pairs].tobytes(), 0, 0, 0.0))
    out = pd.DataFrame(rows, columns=["block", "slice", "totals", "levels", "pair_levels", "tokens", "distinct", "mass"])
    out.loc[0, ["tokens", "distinct"]] = int(totals.sum()), int(learned.sum())
    out.loc[0, "mass"] = float((counts_of(levels[learned]) + 1).sum())
    return out


def slice_scores(blocks: int, tokens: int, distinct: int, mass: float):
    """Scores of a slice's texts from the answers of all blocks, under a mixture of pair and single-word estimates.

    `mass` is the sum of what the filter says of all training words, each plus one: the single-word
    estimates of these and of one unknown word add up to 1."""
    kind = np.min_scalar_type(blocks)

    def back(answers: np.ndarray, homes: bytes) -> np.ndarray:
        """Answers, in the order of their blocks, at the places of what was asked."""
        order = np.argsort(np.frombuffer(homes, kind), kind="stable")
        if len(order) != len(answers):
            raise ValueError("the documents were not the same when they were read again; checkpoint them first")
        out = np.empty_like(answers)
        out[order] = answers
        return out

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["ids"].notna()
        answers = group[~asked].drop_duplicates("block").sort_values("block")
        if not asked.any() or not len(answers):
            raise ValueError("the documents were not the same when they were read again; checkpoint them first")
        out = []
        for r in group[asked].itertuples():
            totals = back(np.concatenate([from_planes(x) for x in answers["totals"]]), r.word_homes)
            levels = back(unpacked(answers["levels"], np.uint8), r.word_homes)
            pair_levels = back(unpacked(answers["pair_levels"], np.uint8), r.pair_homes)
            at, starts = from_planes(r.places), from_planes(r.starts)
            before, after, pair_at = distinct_pairs(at)
            # A pair is not found more often than either of its words.
            pair_levels = np.minimum(pair_levels, np.minimum(levels[before], levels[after]))
            smooth = (counts_of(levels[after]) + 1) / (mass + 1)
            logs = np.log10(PAIR_WEIGHT * pair_shares(pair_levels, levels[before]) + (1 - PAIR_WEIGHT) * smooth)
            base = np.log10((totals + 1) / (tokens + distinct + 1))
            of_text = lambda values: np.add.reduceat(values, starts[:-1])
            out.append(pd.DataFrame(
                {"doc_id": np.frombuffer(r.ids, np.int64), "held_out": ~np.frombuffer(r.training, bool), "n_tokens": np.diff(starts),
                 "n_known": of_text((totals > 0).astype(np.int64)[at]), "train_tokens": tokens, "base_score": of_text(base[at]),
                 "score": of_text(logs[pair_at])}
            ))
        return pd.concat(out)

    return run


def score_documents(docs: DataFrame, training: str = "true") -> DataFrame:
    """Scores of all texts under a model learned from those for which `training` (a condition on doc_id) holds.

    Columns: doc_id, held_out, n_tokens (words and the text's end), n_known
    (tokens that training texts have), train_tokens, base_score (log10
    probability under single-word counts plus one, exact) and score (log10
    probability under the filter's model). Null texts are empty ones: their
    end is still a token. A null doc_id is treated as -1.

    `docs` is read twice and must give its rows in the same order, as stored
    tables do; otherwise an error is raised."""
    spark = docs.sparkSession
    blocks = block_count(spark)
    checkpoint_root(spark)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), "text", F.xxhash64("text").alias("key"))
    rows = rows.withColumn("training", F.coalesce(F.expr(training), F.lit(True)))

    def each_slice(work):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = WordHashes()
            for part in text_slices(frames):
                yield work(part, known, blocks)

        return run

    tallied = (
        rows.mapInPandas(each_slice(deal_grams), "block int, slice bigint, words binary, learned binary, pairs binary, pair_learned binary")
        .groupBy("block")
        .applyInPandas(tally, "block int, slice bigint, totals binary, levels binary, pair_levels binary, tokens bigint, distinct bigint, mass double")
        .checkpoint()
    )
    tokens, distinct, mass = (x or 0 for x in tallied.agg(F.sum("tokens"), F.sum("distinct"), F.sum("mass")).first())
    placed = rows.mapInPandas(
        each_slice(place_tokens),
        "slice bigint, ids binary, training binary, starts binary, places binary, word_homes binary, pair_homes binary",
    )
    return placed.unionByName(tallied.drop("tokens", "distinct", "mass"), allowMissingColumns=True).groupBy("slice").applyInPandas(
        slice_scores(blocks, tokens, distinct, mass),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
