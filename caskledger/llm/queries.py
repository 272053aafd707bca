"""Queries that run the operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.llm.decontamination import find_leaks
from caskledger.llm.domains import fit_domain_classifier
from caskledger.llm.identifiers import IDENTIFIER_KINDS
from caskledger.llm.mixing import Mixture, fit_mixture
from caskledger.llm.personal_data import TERM_KIND, find_personal_data
from caskledger.llm.quality import ACCEPT_THRESHOLD, fit_quality
from caskledger.llm.repeated_substrings import remove_repeats
from caskledger.llm.rows import to_utf8_bytes
from caskledger.llm.simhash import group_near_duplicates
from caskledger.llm.stupid_backoff import score_documents
from caskledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from caskledger.llm.voronoi_search import quantise_embeddings, top_inner_products
from caskledger.llm.warc_reader import list_archives, read_archives
from caskledger.llm.warc_writer import RECORD_ID_PREFIX, write_archives
from caskledger.storage.scratch import scratch_dir

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Target fraction of tokens for each language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table and set a small Arrow batch size unless the session already has one.

    Full texts fill Spark's default 64 MB batches, and an executor holds several copies off-heap.
    """
    spark.conf.set(
        _ARROW_BATCH_CONFIG_KEY, spark.conf.get(_ARROW_BATCH_CONFIG_KEY, "4m")
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_mixture(docs: DataFrame) -> Mixture:
    """Fit sampling rates that match ``docs`` to ``LANGUAGE_WEIGHTS``, using ``lang`` as labels."""
    labelled = docs.select("text", F.col("lang").cast("string").alias("domain"))
    return fit_mixture(
        docs, fit_domain_classifier(labelled, LANGUAGE_WEIGHTS), LANGUAGE_WEIGHTS
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""

    def extract_page_id(field: str) -> Column:
        page_id = F.regexp_extract(
            F.col("fields")[field], rf"^{RECORD_ID_PREFIX}(-?\d+)>", 1
        )
        return page_id.try_cast("long")

    archive_dir = scratch_dir(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    record_type = F.col("fields")["warc-type"]
    # A revisit record has no payload; its headers declare the size and digest of the original.
    declared_bytes = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1)
    is_revisit = record_type == "revisit"
    return read_archives(list_archives(spark, archive_dir)).select(
        extract_page_id("warc-record-id").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and ``URL_RULES`` verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector by quantised inner product."""
    vectors = quantise_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_corpus_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on 400-byte repeats and a digest of the remaining text."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.length(to_utf8_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
    )


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors and its sampling rate for the target weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_rates = language_mixture(docs).assign(docs)
    posterior_columns = [
        F.col("posteriors")[index].alias(f"p_{language}")
        for index, language in enumerate(LANGUAGE_WEIGHTS)
    ]
    return docs_with_rates.select(
        "doc_id", "source", "tokens", "domain", *posterior_columns, "rate", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data and revealing term spans as ``kind:start:end``."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(*IDENTIFIER_KINDS), 256).alias("base_sha256"),
        format_spans(*IDENTIFIER_KINDS, TERM_KIND).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from positive labels, holding out the labels of 20% of the ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    positive_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .filter("quality = 1")
    )
    score = fit_quality(docs, positive_labels).score()
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and closest match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    closest_match = F.get("leaks", 0)
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *(
            closest_match[field].alias(field)
            for field in ("item_id", "similarity", "first_word")
        ),
    )
