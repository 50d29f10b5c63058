"""Quality filtering with heuristic rules followed by a likelihood ratio over hashed n-grams.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fit
to the trusted documents and another to the whole corpus, as in Xie et al., "Data selection for language
models via importance resampling", 2023. A document's score is its log-likelihood ratio per n-gram: near 0
if it resembles the trusted documents, and lower the more it uses n-grams underrepresented in them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.llm.corpus import DOC_ID, WORD, WORDS, select_texts
from tableguard.scratch import materialize

BUCKETS = 2**16
MIN_SCORE = -0.15
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Broadcast up to this many trusted ids to avoid shuffling the texts. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Log ratios are stored as fixed-point integers so that sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratios. ``ratios`` has at most ``buckets`` rows of ``bucket`` and ``log_ratio`` (in millionths)."""

    buckets: int
    ratios: DataFrame


def fit_ratio_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = 5.0,
    broadcast_ids: int = MAX_BROADCAST_IDS,
) -> RatioModel:
    """Fit the model in one scan, counting n-grams in all documents and in those whose ``doc_id`` is in ``trusted``.

    A bucket's ratio is its observed trusted count divided by the count expected from its corpus frequency.
    ``smoothing`` is added to both to limit the effect of rare buckets. Without trusted text every ratio is 1.
    """
    trusted_ids = materialize(trusted.selectExpr(DOC_ID, "true AS trusted").distinct())
    labeled = select_texts(docs).join(
        (
            F.broadcast(trusted_ids)
            if trusted_ids.count() <= broadcast_ids
            else trusted_ids
        ),
        "doc_id",
        "left",
    )
    counts = materialize(
        _explode_ngram_buckets(
            labeled.selectExpr("trusted", f"{WORDS} AS words"), buckets
        )
        .selectExpr("trusted", "stack(2, word_bucket, pair_bucket) AS bucket")
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.expr("count(*) AS in_corpus"), F.expr("count(trusted) AS in_trusted"))
    )
    trusted_fraction = (
        counts.agg(F.expr("sum(in_trusted) / sum(in_corpus)")).first()[0] or 0.0
    )
    ratio = (F.col("in_trusted") + smoothing) / (
        F.col("in_corpus") * trusted_fraction + smoothing
    )
    return RatioModel(
        buckets,
        counts.select(
            "bucket",
            F.round(F.log(ratio) * _FIXED_POINT_SCALE)
            .cast("bigint")
            .alias("log_ratio"),
        ),
    )


def score_quality(
    docs: DataFrame,
    model: RatioModel,
    min_score: float = MIN_SCORE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Compute quality metrics, a score and filter flags from the full text of each document.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: the text has too few words, or too many repeated words;
    - ``kept``: not ``base_failed``, and ``score``, in nats per n-gram, is at least ``min_score``.

    A null or blank text has no words, scores 0 and fails. A value equal to a threshold passes. Rows with
    the same id and text produce one result, and a null id is treated like any other. Other columns are
    not read, and empty input returns no rows.
    """
    ngrams = _explode_ngram_buckets(_compute_metrics(docs), model.buckets)
    for ngram_type in ("word", "pair"):
        ratios = model.ratios.selectExpr(
            f"bucket AS {ngram_type}_bucket", f"log_ratio AS {ngram_type}_ratio"
        )
        ngrams = ngrams.join(F.broadcast(ratios), f"{ngram_type}_bucket", "left")
    log_ratio_sum = "sum(coalesce(word_ratio, 0) + coalesce(pair_ratio, 0))"
    scored = ngrams.groupBy("doc_id", "text_hash").agg(
        *(F.expr(f"CAST(max({name}) AS BIGINT) AS {name}") for name in _METRIC_COLUMNS),
        F.expr(
            f"{log_ratio_sum} / ({_FIXED_POINT_SCALE} * greatest(count(word_bucket) + count(pair_bucket), 1)) AS score"
        ),
    )
    fails_rules = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    is_kept = ~fails_rules & (F.col("score") >= min_score)
    return scored.select(
        "doc_id",
        *_METRIC_COLUMNS,
        fails_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def _explode_ngram_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """Explode to one row per word, with its bucket and that of the bigram it starts. A text without words keeps one row."""
    return (
        df.selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            "*", "get(words, place + 1) AS next_word", "xxhash64(word) AS word_hash"
        )
        .selectExpr(
            "*",
            f"IF(word IS NULL, NULL, pmod(word_hash, {buckets})) AS word_bucket",
            f"IF(next_word IS NULL, NULL, pmod(xxhash64(word_hash, next_word), {buckets})) AS pair_bucket",
        )
    )


def _compute_metrics(docs: DataFrame) -> DataFrame:
    """Return the words and quality metrics of each text, computed per row."""
    tokenized = select_texts(docs).selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        f"{WORDS} AS words",
        "regexp_count(text, '[#*$%&|<>]') AS n_symbols",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD}) AS lines",
    )
    return _with_repeated_trigrams(tokenized).selectExpr(
        "doc_id",
        "text_hash",
        "words",
        "size(words) AS n_words",
        "length(concat_ws('', words)) AS word_chars",
        "n_symbols",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        "size(array_distinct(flatten(transform(repeated, run -> sequence(run.at, run.at + 2))))) AS n_repeat_words",
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeated``: the word trigrams that occur more than once, with their start positions.

    Sorting integers is far cheaper than sorting strings, so trigrams are first sorted by a 32-bit hash
    packed with their position into one bigint. Only those with matching hashes are then sorted by text.
    """
    sorted_hashes = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i))"""
    position = f"CAST(run & {2**32 - 1} AS INT)"
    sorted_trigrams = f"""sort_array(transform(
        {_filter_duplicate_keys("hashed", "shiftright({}, 32)")},
        run -> struct(concat_ws(' ', slice(words, {position} + 1, 3)) AS text, {position} AS at)))"""
    return (
        df.selectExpr("*", f"{sorted_hashes} AS hashed")
        .selectExpr("*", f"{sorted_trigrams} AS spelled")
        .selectExpr("*", f"{_filter_duplicate_keys('spelled', '{}.text')} AS repeated")
    )


def _filter_duplicate_keys(sorted_array: str, key_template: str) -> str:
    """Return SQL that filters a sorted array to the elements that share a key with an adjacent element."""
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in (
            "item",
            f"get({sorted_array}, i - 1)",
            f"get({sorted_array}, i + 1)",
        )
    )
    return f"filter({sorted_array}, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
