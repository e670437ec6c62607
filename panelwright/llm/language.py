"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its typical words in plain text. A text is
compressed with each dictionary, and the language with the smallest output is predicted. If the
margin over the runner-up is too small, the text is in neither language, or both, and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable
from panelwright.sources.workspace import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.01

# A word is typical of a language if its document frequency there is at least this fraction of its
# highest document frequency in any language.
_TYPICAL_USE = 0.25
_WORD_OR_STRETCH = r"\S{1,48}"

# Compress in chunks, or a long text would match against itself instead of the dictionary.
_CHUNK_BYTES = 1024
_LEVEL = 6
# Zstandard leaves a short chunk uncompressed unless it saves enough; zero padding ensures it does.
_BALLAST = bytes(64)


def train_dictionaries(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 1000,
    dictionary_bytes: int = 2**16,
    text: str = "text",
    lang: str = "lang",
) -> dict[str, bytes]:
    """Train one compression dictionary per language, ordered by descending row count.

    Each is trained on a sample of at most `texts_per_language` distinct, untruncated texts, chosen
    by lowest hash. Rows with a null language or no letters are ignored. More than `MAX_LANGUAGES`
    languages raise a `ValueError`, which bounds the data that is collected and later broadcast.
    """
    source = AliasedTable(labelled_df)
    label = source[lang].cast("string")
    valid_df = (
        source.rows.select(label.alias("lang"), source.text(text).alias("text"))
        .filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53)
    )
    language_counts = (
        valid_df.groupBy("lang")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("draw").alias("texts"))
        .orderBy(F.desc("rows"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {lang} holds over {MAX_LANGUAGES} languages")
    if not language_counts:
        return {}

    # Pre-filter to about twice the sample size to limit the shuffle, then trim by rank.
    sampling_rates = F.map_from_arrays(
        F.lit([row.lang for row in language_counts]),
        F.lit([(2 * texts_per_language + 50) / row.texts for row in language_counts]),
    )
    sample_df = (
        valid_df.filter(F.col("draw") < sampling_rates[F.col("lang")])
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= texts_per_language)
    )
    words_df = _build_dictionary_texts(
        materialise(sample_df, "language-sample"), dictionary_bytes
    )
    contents = dict(words_df.collect())
    return {
        row.lang: f" {contents.get(row.lang, '')} ".encode() for row in language_counts
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, based only on the letters in each text.

    The score is the margin: the fraction of bytes saved relative to the runner-up, from 0 to 1.
    A no-dictionary baseline also counts as a runner-up. A text with a margin below `min_margin` is
    rejected but keeps its prediction; ties are broken by the order of `dictionaries`.
    If the text is null or has no letters, or `dictionaries` is empty, it is rejected as `und`.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("lang_pred string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(dictionaries_bc.value)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for batch in batches:
            yield pa.array(
                [classifier.classify(value.as_py()) for value in batch], result_type
            )

    source = AliasedTable(docs)
    normalised_text = F.when(
        _has_letter(source.text(text)), _normalise_text(source.text(text))
    )
    is_rejected = (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    classified_df = (
        source.rows.withColumn("verdict", classify(normalised_text.cast("binary")))
        .select("*", "verdict.*")
        .withColumn("rejected", is_rejected)
    )
    return source.restore(classified_df, "lang_pred", "score", "rejected")


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that `identify_language` rejects."""
    source = AliasedTable(docs)
    input_df = source.rows.withColumn("text", source[text])
    classified_df = identify_language(input_df, dictionaries, min_margin=min_margin)
    return source.restore(classified_df.filter(~F.col("rejected")))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and keep only its words, with a single space before and after each."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )


def _build_dictionary_texts(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate each language's most frequent typical words, up to `max_bytes`.

    The most frequent words come last, where back-references to them are cheapest.
    """
    words = F.regexp_extract_all(
        _normalise_text(F.col("text")), F.lit(_WORD_OR_STRETCH), 0
    )
    language_window = Window.partitionBy("lang")
    frequency_window = language_window.orderBy(F.desc("use"), F.xxhash64("word"))
    sorted_words = F.sort_array(F.collect_list(F.struct("end", "word")), asc=False)
    return (
        sample_df.select(
            "lang", "rank", F.explode(F.array_distinct(words)).alias("word")
        )
        .groupBy("lang", "word")
        .agg(F.count("*").alias("texts"), F.max("rank").alias("rank"))
        .withColumn("use", F.col("texts") / F.max("rank").over(language_window))
        .withColumn("most_use", F.max("use").over(Window.partitionBy("word")))
        .filter(F.col("use") >= _TYPICAL_USE * F.col("most_use"))
        .withColumn("end", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .filter(F.col("end") < max_bytes)
        .groupBy("lang")
        .agg(F.array_join(sorted_words["word"], " "))
    )


class _Classifier:
    """Per-task classifier with one compressor per language and a no-dictionary baseline."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        # All languages must use the same parameters, so derive them from the largest dictionary.
        params = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL,
            source_size=_CHUNK_BYTES,
            dict_size=max(map(len, dictionaries.values()), default=0),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        self._languages = list(dictionaries)
        self._compressors = []
        for content in dictionaries.values():
            zstd_dict = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            )
            self._compressors.append(compressor)
        self._compressors.append(zstandard.ZstdCompressor(compression_params=params))

    def classify(self, text: bytes | None) -> tuple[str, float]:
        if text is None or not self._languages:
            return UNDETERMINED, 0.0
        starts = range(0, len(text), _CHUNK_BYTES)
        chunks = [text[start : start + _CHUNK_BYTES] + _BALLAST for start in starts]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best_index = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        return self._languages[best_index], max(1 - best_size / min(sizes), 0.0)
