"""Credential detection that separates live secrets from examples by how widely they occur.

A real credential belongs to one owner. A value that appears in many repositories of many owners is a
documentation example, a test vector or a public checksum. Values are counted by their SHA-256, so no
plaintext secret is shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableguard.llm.corpus import DOC_ID, TEXT
from tableguard.operators.joins import lookup
from tableguard.scratch import materialize


class Detector(NamedTuple):
    """Regex rule for one kind of secret. Matches are leftmost and non-overlapping, but may overlap other kinds."""

    kind: str
    pattern: str
    # The capture group that holds the value. It must end where the match ends.
    group: int = 0
    # A match is dropped unless this pattern is found in its value.
    requires: str = ""
    # High-confidence matches are always reported. Low-confidence ones are suppressed if classified as examples.
    sure: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        requires=".{6}",
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    # Tokens with a documented vendor prefix: GitHub, GitLab, Slack, Stripe or Google.
    Detector(
        "prefixed",
        r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|AIza)[\w-]{20,}",
        sure=False,
    ),
    Detector("url_password", r"://[^\s/:@]+:([^\s/@]{6,})(?=@)", group=1, sure=False),
    Detector(
        "opaque",
        "[A-Za-z0-9+/]{32,}={0,2}",
        requires="^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
        sure=False,
    ),
)


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_repos: int = 5,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per detected secret. ``repository`` and ``owner`` are SQL expressions over the input columns.

    Returns ``doc_id``, ``kind``, ``start`` and ``end`` (0-based code points, end exclusive), ``value_sha256``,
    ``n_repositories``, ``n_owners`` and ``verdict``. The verdict is ``example`` for a value found in at
    least ``min_example_repos`` repositories of at least ``min_example_owners`` owners, and ``live`` otherwise.
    ``start`` is the offset of the value. The last column, ``match_start``, includes any prefix such as ``token=``.

    Texts are scanned in full; null texts, empty texts and empty input produce no rows. A null owner or
    repository counts as a distinct value, and a null id is reported like any other. Duplicate rows are
    counted and reported only once. Other columns are not read.
    """
    texts = docs.selectExpr(
        DOC_ID,
        f"{TEXT} AS text",
        f"xxhash64({owner}) AS owner",
        f"xxhash64(xxhash64({owner}), xxhash64({repository})) AS repository",
    )
    matches = materialize(_extract_matches(texts, detectors))
    value_counts = (
        matches.filter("valid")
        .groupBy("value_sha256", "owner")
        .agg(F.expr("count(DISTINCT repository) AS n_repositories"))
        .groupBy("value_sha256")
        .agg(
            F.expr("sum(n_repositories) AS n_repositories"),
            F.expr("count(*) AS n_owners"),
        )
    )
    is_example = (
        f"n_repositories >= {min_example_repos} AND n_owners >= {min_example_owners}"
    )
    return (
        lookup(_add_match_offsets(matches), value_counts, ["value_sha256"], "inner")
        .withColumn("verdict", F.expr(f"IF({is_example}, 'example', 'live')"))
        .filter("sure OR verdict = 'live'")
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "value_sha256",
            "n_repositories",
            "n_owners",
            "verdict",
            "match_start",
        )
    )


def _extract_matches(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all matches, valid or not. ``advance`` is the distance in code points between consecutive match ends."""
    scanned = texts.select(
        "*",
        F.array(
            *(
                F.regexp_extract_all("text", F.lit(detector.pattern), 0)
                for detector in detectors
            )
        ).alias("found"),
    )
    match_arrays = (
        F.when(
            F.size(F.col("found")[index]) > 0,
            _describe(detector, F.col("found")[index]),
        ).otherwise(F.array())
        for index, detector in enumerate(detectors)
    )
    hashed = scanned.withColumn("text_hash", F.xxhash64("text"))
    return hashed.select(
        "doc_id", "text_hash", "owner", "repository", F.inline(F.concat(*match_arrays))
    )


def _describe(detector: Detector, matches: Column) -> Column:
    parts = F.arrays_zip(
        F.slice(F.split("text", F.lit(detector.pattern)), 1, F.size(matches)).alias(
            "gap"
        ),
        matches.alias("whole"),
        F.regexp_extract_all("text", F.lit(detector.pattern), detector.group).alias(
            "value"
        ),
    )
    return F.transform(
        parts,
        lambda part, ordinal: F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.sure).alias("sure"),
            ordinal.alias("ordinal"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["value"]).alias("length"),
            F.length(part["whole"]).alias("match_length"),
            part["value"].rlike(detector.requires).alias("valid"),
            F.sha2(part["value"], 256).alias("value_sha256"),
        ),
    )


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("ordinal")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("valid")
    )
