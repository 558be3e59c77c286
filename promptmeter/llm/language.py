"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams in descending order of frequency. Each document is assigned
the language whose profile has the smallest out-of-place distance to its own. N-grams of one to three characters are
extracted after lowercasing the text and collapsing each run of non-letters into a single space.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    desc,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from promptmeter.llm.batches import (
    StringBuffer,
    chunk_slices,
    concat_ranges,
    run_starts,
)
from promptmeter.llm.workers import map_texts, prepare_workers
from promptmeter.scaling.ranking import top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

Profiles = Mapping[str, Sequence[str]]

# Each 64-bit key packs a text's index within its chunk and three letter codes. Code 0 is padding and 1 is a space.
_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_CHUNK_ROWS = 2 ** (63 - _GRAM_BITS)
_CHUNK_BYTES = 2**17
_LETTERS_PER_BATCH = 2**20
_SPACE = 1


def fit_profiles(
    labelled: DataFrame, profile_size: int = 1000, documents_per_language: int = 2000
) -> Profiles:
    """Return the `profile_size` most frequent n-grams for each `lang`, breaking ties alphabetically.

    N-grams are counted over the full `text` of up to `documents_per_language` rows, sampled by a hash of `doc_id` (or
    of the text if the id is null). Duplicate ids keep the lexicographically smallest text. Rows with no language or no
    letters are ignored, and empty input returns no profiles. Raises ValueError for more than 1,000 languages.
    """
    sample_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    hashed = labelled.select("doc_id", "lang", "text", sample_hash.alias("lot")).filter(
        col("lang") != UNDETERMINED
    )
    doc_count = approx_count_distinct("doc_id") + count_if(isnull("doc_id"))
    sizes = hashed.groupBy("lang").agg(doc_count).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not sizes:
        return {}
    # Downsample each language to about twice its limit first to keep the exact top-k selection cheap.
    moduli = map_from_arrays(
        lit([lang for lang, _ in sizes]),
        lit([max(1, size // (2 * documents_per_language)) for _, size in sizes]),
    )
    downsampled = hashed.filter(
        (col("lot") % moduli[col("lang")] == 0) & col("text").rlike(r"\p{L}")
    )
    deduplicated = downsampled.groupBy("lang", "lot").agg(F.min("text").alias("text"))
    sample = top_k_per_group(deduplicated, ["lang"], ["lot"], documents_per_language)

    prepare_workers(labelled.sparkSession)
    partial_counts = sample.select("lang", "text").mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_k_per_group(counts, ["lang"], [desc("count"), "gram"], profile_size)
    profiles: dict[str, list[str]] = {}
    for lang, _, gram in sorted(ranked.select("lang", "position", "gram").collect()):
        profiles.setdefault(lang, []).append(_decode_gram(gram))
    return profiles


def identify_languages(
    documents: DataFrame, profiles: Profiles, document_size: int = 300
) -> DataFrame:
    """Add `lang_pred`, the language predicted from the full `text`, and a `score` between 0 and 1.

    The distance to a language is the sum of rank differences over the document's `document_size` most frequent n-grams.
    An n-gram missing from the language is penalized by the size of the largest profile. The score is
    1 - distance / maximum distance, and ties between languages are broken alphabetically. Null texts and texts with no
    letters get `und` with score 0, as do all texts if `profiles` is empty. All rows (including duplicates) and columns
    are preserved, except that existing `lang_pred` and `score` columns are overwritten. Empty input returns no rows.
    """
    prediction = _predict_language(profiles, document_size)
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def keep_languages(
    documents: DataFrame,
    profiles: Profiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
    document_size: int = 300,
) -> DataFrame:
    """Filter to rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all profiled languages. Texts with no letters are always dropped. If `profiles` is empty,
    no prediction is possible, so all other rows are kept.
    """
    if not profiles:
        return documents.filter(col("text").rlike(r"\p{L}"))
    pred = _predict_language(profiles, document_size)
    is_allowed = pred["lang"].isin(
        list(profiles if languages is None else languages)
    ) & (pred["lang"] != UNDETERMINED)
    return documents.filter(is_allowed & (pred["score"] >= min_score))


def _predict_language(profiles: Profiles, document_size: int) -> Column:
    if not profiles:
        return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    langs = sorted(profiles)
    penalty = max(document_size, *map(len, profiles.values()))
    encoded_profiles = [
        np.array([_encode_gram(gram) for gram in profiles[lang]], np.int64)
        for lang in langs
    ]
    # The last column is a sentinel for out-of-vocabulary n-grams. The default rank always incurs the full penalty.
    grams = np.unique(np.concatenate([*encoded_profiles, [2**_GRAM_BITS]]))
    ranks = np.full(
        (len(langs), len(grams)), 2 * penalty, np.min_scalar_type(2 * penalty)
    )
    for row, profile in zip(ranks, encoded_profiles):
        row[np.searchsorted(grams, profile)] = np.arange(len(profile))
    model = SparkSession.active().sparkContext.broadcast((grams, ranks))

    def predict(texts: StringBuffer) -> pa.Array:
        vocab, lang_ranks = model.value
        doc_idx, gram, rank = _top_grams(texts, document_size)
        cols = np.searchsorted(vocab, gram)
        cols[vocab[cols] != gram] = -1
        costs = [
            np.bincount(
                doc_idx, np.minimum(np.abs(row[cols] - rank), penalty), len(texts)
            )
            for row in lang_ranks
        ]
        max_cost = np.bincount(doc_idx, minlength=len(texts)) * penalty
        lang = pa.array([*langs, UNDETERMINED]).take(
            np.where(max_cost > 0, np.argmin(costs, axis=0), len(langs))
        )
        score = (max_cost - np.min(costs, axis=0)) / np.maximum(max_cost, 1)
        return pa.StructArray.from_arrays([lang, pa.array(score)], ["lang", "score"])

    return map_texts(
        col("text"), predict, "lang string, score double", _CHUNK_BYTES, _CHUNK_ROWS
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = StringBuffer.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            chunks = (
                texts.part(rows) for rows in chunk_slices(texts.sizes, 8 * _CHUNK_BYTES)
            )
            grams, counts = np.hstack(
                [
                    _count_grams(chunk, np.zeros(len(chunk), np.int64))
                    for chunk in chunks
                ]
            )
            unique_grams, inverse = np.unique(grams, return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_grams)),
                    "gram": unique_grams,
                    "count": totals,
                }
            )


def _top_grams(
    texts: StringBuffer, profile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's most frequent n-grams as parallel arrays of text index, n-gram and rank."""
    keys, counts = _count_grams(texts, np.arange(len(texts)))
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    counts = counts[sort_order]
    doc_idx = keys >> _GRAM_BITS
    # Sorting packed (text, descending count, index) values is several times faster than a stable argsort.
    index_bits = len(keys).bit_length()
    ranking = np.sort(
        doc_idx << _GRAM_BITS
        | counts.max(initial=0) - counts << index_bits
        | np.arange(len(keys))
    )
    starts = run_starts(doc_idx)
    sizes = np.minimum(np.diff(starts, append=len(keys)), profile_size)
    top_keys = keys[ranking[concat_ranges(starts, sizes)] & 2**index_bits - 1]
    return (
        top_keys >> _GRAM_BITS,
        top_keys & 2**_GRAM_BITS - 1,
        concat_ranges(np.zeros_like(starts), sizes),
    )


def _count_grams(texts: StringBuffer, group_ids: np.ndarray) -> np.ndarray:
    """Return a two-row array of the distinct packed (group id, n-gram) keys and their counts."""
    letters, ends = _encode_letters(texts)
    # Each position starts a trigram key, truncated at the end of its text. Shorter n-grams are prefixes of that key.
    partial_counts = []
    for start in range(0, ends[-1], _LETTERS_PER_BATCH):
        batch = letters[start : start + _LETTERS_PER_BATCH + 2].astype(np.int64)
        keys = np.repeat(
            group_ids << _GRAM_BITS,
            np.diff(np.clip(ends, start, start + len(batch) - 2), prepend=start),
        )
        keys |= (
            batch[:-2] << 2 * _LETTER_BITS | batch[1:-1] << _LETTER_BITS | batch[2:]
        ) * (batch[:-2] > 0)
        partial_counts.append(np.unique(keys, return_counts=True))
    keys, counts = np.hstack(partial_counts)
    sort_order = np.argsort(keys, kind="stable")

    results = []
    keys = keys[sort_order]
    counts = counts[sort_order]
    for shift in (0, _LETTER_BITS, 2 * _LETTER_BITS):
        prefixes = keys >> shift
        prefix_starts = run_starts(prefixes)
        keys = prefixes[prefix_starts] << shift
        counts = np.add.reduceat(counts, prefix_starts)
        is_valid = prefixes[prefix_starts] & 2**_LETTER_BITS - 1 > (
            _SPACE if shift == 2 * _LETTER_BITS else 0
        )
        results.append([keys[is_valid], counts[is_valid]])
    return np.hstack(results)


def _encode_letters(texts: StringBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated letter codes of all texts and the end offset of each text.

    Words are surrounded by single spaces, and each text is terminated by two zeros.
    """
    padded = [
        f" {text.decode(errors='replace')}   " for text in texts.arrow().to_pylist()
    ]
    letters = _alphabet()[0][
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    stops = np.cumsum([len(text) for text in padded])
    letters[stops - 1] = letters[stops - 2] = 0
    letters = letters[
        np.append(True, (letters[1:] != _SPACE) | (letters[:-1] != _SPACE))
    ]
    return letters, np.flatnonzero(letters == 0)[::2]


@cache
def _alphabet() -> tuple[np.ndarray, str]:
    """Return lookups from code point to lowercase letter code (a space for non-letters), and from code to letter."""
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    code_points = np.flatnonzero(np.char.isalpha(all_chars))
    letter_codes = np.full(len(all_chars), _SPACE, np.int32)
    letter_codes[code_points] = (
        np.searchsorted(
            code_points, np.char.lower(all_chars[code_points]).view(np.uint32)
        )
        + 2
    )
    return letter_codes, "\0 " + "".join(all_chars[code_points].tolist())


def _encode_gram(gram: str) -> int:
    return sum(
        int(_alphabet()[0][ord(letter)]) << (2 - i) * _LETTER_BITS
        for i, letter in enumerate(gram)
    )


def _decode_gram(encoded_gram: int) -> str:
    letter_codes = (
        encoded_gram >> i * _LETTER_BITS & 2**_LETTER_BITS - 1 for i in (2, 1, 0)
    )
    return "".join(_alphabet()[1][code] for code in letter_codes if code)
