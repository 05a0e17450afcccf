"""Corpus jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns one row per document or page.

They run the operators of this package with production settings on whole tables,
and turn texts and lists into digests where a reader wants to compare results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import output_dir
from decadal.llm.byte_bpe import read_ranks, token_digests
from decadal.llm.decontamination import mark_benchmark_passages
from decadal.llm.fill_in_middle import add_fill_in_middle, original_text
from decadal.llm.fingerprints import neighbour_fingerprints
from decadal.llm.html_text import add_main_text
from decadal.llm.language_id import add_language, held_out, learn_profiles
from decadal.llm.line_dedup import drop_repeated_lines
from decadal.llm.near_duplicates import near_duplicate_groups
from decadal.llm.ranked_search import best_documents
from decadal.llm.sharding import shard_rows
from decadal.llm.token_shards import read_documents, write_token_shards
from decadal.llm.toxicity import add_toxicity, learn_examples
from decadal.llm.url_filter import judge_urls
from decadal.sources.tables import read_table

# Rank file of the multilingual vocabulary in the folder of tokenizers.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Tokenizer that stored ids are made with.
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped as repeated, and a digest of the text that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def shard_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard and slot for each document; shards differ by one row at most."""
    places = shard_rows(read_table(spark, base_dir, "documents")).drop("row_no")
    nothing = F.lit(None).cast("int")
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", nothing.alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    examples = learn_examples(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return add_toxicity(docs, examples).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")


def text_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of each document and an edited form of it, and how like they are."""
    return neighbour_fingerprints(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's URL allowed or blocked, by rule or by the trees learned from what rules decide."""
    return judge_urls(read_table(spark, base_dir, "pages"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of what they decode to."""
    return token_digests(read_table(spark, base_dir, "documents"), tokenizer_ranks())


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out()))
    return add_language(docs.drop("lang"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    return add_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), width=4)


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def gap_filling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the new text and of the one rebuilt from it."""
    made = add_fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    rebuilt = original_text(F.col("fim_text"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(rebuilt.cast("binary"), 256).alias("restored_sha256"),
    )


def stored_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store all documents as shards of token ids, and read back where each document lies in them."""
    path = f"{out_dir or output_dir(spark, base_dir, 'corpus')}/token_shards"
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), "rb") as file:
        write_token_shards(read_table(spark, base_dir, "documents"), path, file.read())
    return read_documents(spark, path)
