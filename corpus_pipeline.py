"""From raw documents to a training corpus: filter, deduplicate, decontaminate, sanitise, mix.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables, and derives everything else from its input. All stages except
the last preserve the input columns, and all return an empty result for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.llm.decontamination import drop_leaks
from caskledger.llm.personal_data import sanitise
from caskledger.llm.quality import ACCEPT_THRESHOLD, fit_quality
from caskledger.llm.queries import language_mixture, read_corpus_table
from caskledger.llm.simhash import drop_near_duplicates
from caskledger.session import build_session
from caskledger.storage.outputs import OutputFolder
from caskledger.storage.scratch import passing_scratch, scratch_dir

log = logging.getLogger(__name__)

TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on positive labels. Keep all if there are none."""
    positive_labels = read_corpus_table(spark, sf_dir, "labels").filter("quality = 1")
    return docs.filter(fit_quality(docs, positive_labels).score() >= ACCEPT_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. All blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and very short texts never match."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and update ``n_chars``. Rows without PII are unchanged."""
    return sanitise(docs, length_column="n_chars")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to the target language weights, dropping blank texts."""
    return language_mixture(docs).draw(docs).drop("posteriors", "copies")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("domain_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Outputs go to the run's scratch space, or are persisted in ``stages_dir`` if it is given. In
    that case, a rerun on unchanged inputs resumes after the last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    if stages_dir:
        outputs = OutputFolder(
            spark, f"{stages_dir}/{_fingerprint_inputs(spark, sf_dir)}"
        )
    else:
        outputs = OutputFolder(spark, scratch_dir(spark, "stages"))
    for name, stage in STAGES:
        if outputs.folder.exists(name):
            log.info("%s was finished by an earlier run", name)
        else:
            with passing_scratch(spark):
                outputs.write(name, stage(spark, docs, sf_dir))
        docs = outputs.read(name)
        log.info("%s leaves %d documents", name, docs.count())
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([f"{sf_dir}/{table}.parquet" for table in TABLES])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.format_string("input-%016x", digest)).first()[0]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("corpus_dir", help="new folder for the resulting Parquet files")
    parser.add_argument(
        "--stages-dir", help="keep each stage's result here, to resume a run from"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args.tables_dir, args.stages_dir).write.parquet(args.corpus_dir)


if __name__ == "__main__":
    main()
