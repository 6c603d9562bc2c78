"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, mask and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All but the last return their input columns, including any extra ones. Every stage
handles null ids and texts, duplicate rows and empty tables, as documented below.
"""

from pyspark.sql import DataFrame, SparkSession

from advertide.llm.frames import read_corpus_table, stored
from advertide.llm.personal_data import mask_personal_data
from advertide.llm.quality import keep_good_quality
from advertide.llm.queries import MIXTURE, SIMHASH, benchmark, train_quality_model


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality model trained on ``labels``; without labels, keep all rows.

    Null text is treated as an empty string, and duplicate rows are all kept or all dropped.
    """
    return keep_good_quality(docs, train_quality_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group.

    Duplicate rows share a group, as do all null, empty and blank texts.
    """
    return SIMHASH.drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with ``benchmark``; null and empty texts are kept."""
    return benchmark(spark, sf_dir).drop_documents(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for the masked rows. All other rows are unchanged."""
    return mask_personal_data(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to twice, numbered in ``copy``.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return MIXTURE.mix(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_masking", mask_identifiers),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
