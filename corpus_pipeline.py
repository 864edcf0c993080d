"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return exactly the ``documents`` schema; extra columns are dropped to avoid name collisions. Every
stage processes long texts without truncation and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fareweather.llm.corpus import DOCUMENT_COLUMNS, read_table
from fareweather.llm.decontamination import drop_contaminated
from fareweather.llm.packing import assemble_sequences, pack_documents
from fareweather.llm.quality import filter_by_quality
from fareweather.llm.queries import piece_digests
from fareweather.llm.secret_scan import mask_secrets
from fareweather.llm.simhash import drop_near_duplicates
from fareweather.session import get_session
from fareweather.sources.scratch import keeps_only_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Only the text is checked, so duplicate rows and nulls in other columns get no special handling.
    """
    return filter_by_quality(docs.select(DOCUMENT_COLUMNS))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates.

    Fingerprints use three-word shingles and match at a Hamming distance of at most two. Null ids
    sort last, duplicate rows are kept once, and all texts without words form one cluster.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. Overlapping secrets share a single mask.

    All rows are kept, including duplicates. Rows without secrets are unchanged, nulls included.
    """
    return mask_secrets(docs.select(DOCUMENT_COLUMNS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 2,048-token sequences, each with its token ``ids``.

    All rows are packed, including duplicates. Null or empty text yields only the end token, and a
    null source is allocated a share like any other source.
    """
    return piece_digests(pack_documents(docs), "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


@keeps_only_result
def _run_stages(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    """Run the first ``stages`` stages, releasing each input once its output is materialized."""
    _, stage = STAGES[stages - 1]
    if stages == 1:
        return stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return stage(spark, _run_stages(spark, sf_dir, stages - 1), sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    return _run_stages(spark, sf_dir, len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    assemble_sequences(run(get_session(), options.data)).write.parquet(options.output)
