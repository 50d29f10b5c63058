"""Build training sequences from raw documents: language ID, exact and near deduplication, mixing and packing.

Each stage consumes the previous stage's output. All but the last preserve the schema of ``documents``,
including any extra columns, regardless of name. Every stage processes texts without truncation and returns
an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tableguard.llm import exact_dedup, jobs, language, packing, simhash
from tableguard.llm.corpus import read_documents
from tableguard.scratch import materialize, staged


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it cannot classify.

    Null texts, texts with no letters and rows with a null id are dropped, as are all rows if none is
    labeled. A null label alone does not drop a row. Duplicate rows are kept or dropped together.
    """
    return language.drop_rejected(
        docs.filter("doc_id IS NOT NULL"), jobs.production_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null and blank texts form one group, duplicate rows collapse to one, and rows with a null id are dropped.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster.

    Documents are linked when their SimHash fingerprints (three-word shingles) are within Hamming distance 3.
    Null and blank texts form one group, duplicate rows collapse to one, and rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the data mixture, each at most twice, and return them in mixture order.

    A null source counts as its own source, and duplicate rows count as one document. Rows with no words
    or a null id are dropped.
    """
    return jobs.production_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per sequence with its token ids and their checksum.

    Every row is packed, including duplicates. A null or empty text produces only the end token.
    """
    return packing.bucket_by_length(packing.decompose(docs)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Each intermediate result is released once the next is written, so at most two are stored at a time.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(spark, stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
