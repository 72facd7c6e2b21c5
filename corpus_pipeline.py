"""From raw documents to token ids: filters, duplicates, benchmark leaks and encoding, one stage after the other.

Each stage takes all documents that the stage before it kept. Results are written as Parquet between the stages,
so a lost executor or a restart repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from galecast.llm.contamination import drop_contaminated
from galecast.llm.copies import drop_copies
from galecast.llm.pieces import encode_documents, read_model
from galecast.llm.simhash import drop_near_duplicates
from galecast.llm.toxicity import drop_toxic
from galecast.workspace import new_run_dir, read_input


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, rejects are dropped."""
    return drop_toxic(docs, read_input(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts the one with the largest id stays."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates (three-word shingles, three differing bits) the one with the smallest id stays."""
    return drop_near_duplicates(docs, width=3, radius=3)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item, or all of a shorter one, are dropped."""
    return drop_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, its next best segmentations, and whether the ids give its text back."""
    return encode_documents(docs, read_model(), n_best=3)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark texts", without_benchmark_texts),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_input(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
