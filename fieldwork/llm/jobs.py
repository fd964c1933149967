"""The operators of this package bound to the standard tables: ``job(spark, tables_dir)``.

Every job reads its whole table and returns one row for each input row or query, with
digests where the operator's own output is long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.llm import bpe, chat_format, chat_layouts, contamination, exact_copies, hard_negatives, html_text, language, line_dedup, near_duplicates, token_files, url_filter, vector_search
from fieldwork.session import run_folder, table

# Hosts and paths with a fixed verdict, whatever terms their URLs hold.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]
# The id that ends each document in token files.
END_ID = 2


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a fifth of them.

    ``held_out`` marks that fifth, chosen by a checksum of the id, so accuracy can be
    measured on it.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES, keep=["page_id"])


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    back = bpe.decode_ids(bpe.encode_texts(docs, ranks, keep=["doc_id"]), ranks)
    return back.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, then read each one's place, length and checksum back."""
    path = run_folder(spark, "token_files")
    docs = table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), END_ID, vocabulary=50_257)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = html_text.extract_main_text(table(spark, tables_dir, "pages"), html_text.fit_block_tagger(), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = contamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their formatted text.

    ``rows`` has one row for each turn: conv_id, turn, role, text.
    """
    turns = chat_layouts.canonical_turns(rows, turn="turn")
    back = chat_format.read_conversations(chat_format.format_conversations(turns))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.filter("turns", lambda t: t["loss"])["text"], "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat others of the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def _whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``rows`` with a column ``vector``: the components times ``scale``, rounded down, so that scores are exact.

    Rows without an embedding, or with a component that is null or not finite, are left out.
    """
    rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite).withColumn("vector", F.transform("embedding", lambda x: F.floor(x * scale)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth embedding among all others."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.top_inner_products(_whole_vectors(rows, 1024).select("vec_id", "vector"), "vec_id % 100 = 0")


def embedding_hard_negatives(rows: DataFrame) -> DataFrame:
    """For every hundredth embedding and its five best matches of the same label, the rows of other labels that come closest.

    ``rows`` has vec_id, label and embedding.
    """
    return hard_negatives.hard_negatives(_whole_vectors(rows, 256), "vec_id % 100 = 0")


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are the same but for white space, and which one of them stays."""
    return exact_copies.exact_copies(table(spark, tables_dir, "documents"))
