"""From raw documents to training tokens: four stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import encode_texts, read_ranks
from tidemill.llm.jobs import MIN_QUALITY, default_ranks
from tidemill.llm.mixing import repeat_rows
from tidemill.llm.near_duplicates import drop_near_duplicates
from tidemill.llm.quality import score_quality, train_quality
from tidemill.sources.storage import stored
from tidemill.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text scores low on quality, as the stored labels mark it."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, out="_quality").filter(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and select documents so that each source gives the words its weight calls for."""
    return repeat_rows(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode_texts(docs, read_ranks(default_ranks()))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_by_source),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
