"""The package's operators applied to whole tables of a folder.

Each function takes a session and the folder that holds `documents.parquet`, `labels.parquet`,
`pages.parquet`, `conversations.parquet` and `embeddings.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm import chat, collocations, decontamination, exact_dedup, html_text, line_dedup, mixing, ngram_join, packing, passage_dedup, toxicity, vector_search

TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model fitted on the labels not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    return toxicity.score(docs.select("doc_id", "text"), model, score_column="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue as each of its participants would have to continue it, with loss masks."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays among the documents with the same text."""
    return exact_dedup.equal_texts(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_dedup.delete_repeated_lines(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of one pass-counted mixture in which no source is repeated more than 1.25 times."""
    mixed = mixing.mix(_table(spark, folder, "documents"), max_repeats=1.25)
    return mixed.select("row.doc_id", "row.source", "source_weight", "pass", "place")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_json())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near copies: at least 90 percent equal three-word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), words=3, similarity=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats earlier passages of 100 bytes or more, and a digest of the rest."""
    rest = passage_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat passages of benchmark items, and a digest of these items' ids."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
