"""Report queries that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.llm.chats import render_maximal
from advertide.llm.decontamination import Benchmark
from advertide.llm.extraction import with_main_text
from advertide.llm.frames import read_corpus_table, text_or_empty
from advertide.llm.mixing import Mixture, round_robin_weights
from advertide.llm.passages import Matcher, count_words, remove_passages
from advertide.llm.personal_data import with_personal_data
from advertide.llm.quality import RuleEnsemble, fit_rule_ensemble, with_quality
from advertide.llm.ranges import covered
from advertide.llm.repeats import ExactSubstringDeduplicator
from advertide.llm.search import VectorIndex, quantise_embeddings
from advertide.llm.simhash import SimHash

SIMHASH = SimHash(shingle_words=3, max_distance=3)
MIXTURE = Mixture(round_robin_weights((5, 2, 1)), scale=1.5, max_repeats=2)

# PII kinds that can be detected from their format alone.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def is_held_out() -> Column:
    """Flag the third of documents held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> RuleEnsemble:
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_rule_ensemble(documents, labels.filter(~is_held_out()))


def benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    return Benchmark(read_corpus_table(spark, data_dir, "benchmark"), window_words=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a rule ensemble fitted on the training split."""
    documents = _read_documents(spark, data_dir)
    scored = with_quality(documents, train_quality_model(spark, documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with a count for each base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )
        return F.array_join(formatted, ",")

    return with_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document and the target for its source."""
    sampled = MIXTURE.with_copies(_read_documents(spark, data_dir, "source"))
    num_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", num_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and the benchmark items matched."""
    hits = benchmark(spark, data_dir).with_hits(_read_documents(spark, data_dir))
    return hits.select(
        "doc_id",
        "n_words",
        covered(hits.hit_ranges).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_ranges") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = SIMHASH.groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of another, and count their training characters."""
    chats = render_maximal(read_corpus_table(spark, data_dir, "conversations"))
    return chats.withColumn("n_trained", covered(chats.trained_ranges)).drop(
        "trained_ranges"
    )


def fuzzy_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words removed as near-duplicates of earlier text, and later reuses."""
    matcher = Matcher(min_words=50, min_identity=0.8, seed_words=5)
    deduplicated = remove_passages(_read_documents(spark, data_dir), matcher)
    return deduplicated.select(
        "doc_id",
        count_words(deduplicated.text).alias("n_words"),
        covered(deduplicated.removed_ranges).alias("n_removed"),
        F.size("removed_ranges").cast("long").alias("n_spans"),
        F.array_min("source_ids").alias("source_doc_id"),
        "n_reuses",
        (F.size("removed_ranges") + deduplicated.n_reuses > 0).alias("shares_passage"),
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document as duplicate substrings of at least 400 bytes."""
    deduplicated = ExactSubstringDeduplicator(min_bytes=400).remove(
        _read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        covered(deduplicated.removed_ranges).alias("n_removed"),
        F.size("removed_ranges").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the ten nearest other embeddings."""
    vectors = quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return VectorIndex.build(vectors).top_k(vectors.filter("vec_id % 100 = 0"), k=10)
