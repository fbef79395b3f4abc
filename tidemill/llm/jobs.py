"""Jobs over stored tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import decode_tokens, encode_texts, read_ranks, tokens_sha256
from tidemill.llm.clusters import cluster_vectors
from tidemill.llm.fingerprints import fingerprint_edits
from tidemill.llm.language_model import score_texts
from tidemill.llm.licenses import NAMES, scan_licenses
from tidemill.llm.manifest import build_manifest, fold_proof, leaf_digest
from tidemill.llm.mixing import mix_sources
from tidemill.llm.near_duplicates import near_duplicates
from tidemill.llm.neighbours import nearest_neighbours
from tidemill.llm.quality import score_quality, train_quality
from tidemill.llm.url_filter import SiteRule, filter_urls
from tidemill.llm.vector_links import link_vectors
from tidemill.sources.tables import read_table

#: Texts that score less are judged to be of low quality.
MIN_QUALITY = 0.3
SITE_RULES = [
    SiteRule("net", "/", allow=False),
    SiteRule("example.net", "/en/", allow=True),
    SiteRule("example.com", "/de/", allow=False),
    SiteRule("org", "/fr/", allow=True),
]
#: Sites that no rule names are blocked if their host or path holds one of these.
BLOCKED_GLOBS = ["**spam**", "**adult**", "**casino**", "**porn**", "**phishing**", "**malware**"]


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _part_of(id_col: str, parts: int) -> Column:
    """A fixed part of the documents by a checksum of their id, from 0."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes, and how often it names one of the best known."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    names = F.filter("spans", lambda s: s["template"] < len(NAMES))
    starts = F.transform(names, lambda s: s["first_word"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of them."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _part_of("doc_id", 5) == 0
    model = train_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of what they decode to."""
    ranks = read_ranks(default_ranks())
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), tokens_sha256("tokens").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document before and after an edit."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES, BLOCKED_GLOBS).drop("url")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each document, learned from six sevenths of them."""
    held_out = _part_of("doc_id", 7) == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on copies of which a third were tampered with.

    Tampering lower-cases the text, so a document without capitals still passes.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*(F.translate("text", ascii_uppercase, ascii_lowercase) if c == "text" else F.col(c) for c in columns)))
    docs = read_table(spark, data_dir, "documents").withColumn("tampered", tampered)
    found = build_manifest(docs, columns, carry=["tampered"]).select("doc_id", "tampered", "manifest.*")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = fold_proof(F.coalesce("tampered", "leaf"), F.col("path"))
    proved = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding around sixteen centroids, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of each embedding, and how many others it is linked with."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
