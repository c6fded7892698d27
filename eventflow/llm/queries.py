"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, tables_dir)`` and returns one row per document, page or conversation
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.chat_format import format_conversations, parse_formatted, trained_text
from eventflow.llm.decontaminate import find_passages
from eventflow.llm.hard_negatives import mine_negatives
from eventflow.llm.hilbert_shards import assign_shards
from eventflow.llm.license_scan import phrase_matches, template_matches
from eventflow.llm.merkle_manifest import HEIGHT, folded, prove_rows, record_digest, siblings
from eventflow.llm.ngram_join import link_documents
from eventflow.llm.quality_rules import judge_quality
from eventflow.llm.secret_scan import find_secrets
from eventflow.llm.source_mix import mix_sources
from eventflow.llm.token_counts import count_tokens, read_vocabulary
from eventflow.llm.toxicity import fit_toxicity, score_toxicity
from eventflow.llm.url_filter import filter_urls, url_rules

#: An allowed domain with blocked sections, and a section-wise list for another one.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rotating_weights(docs: DataFrame) -> dict[str | None, int]:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, the null source last."""
    names = [r[0] for r in docs.select("source").distinct().collect()]
    return {s: i % 3 + 1 for i, s in enumerate(sorted(names, key=lambda s: (s is None, s or "")))}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document so that sources share the corpus by weight, none over three times its size."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, rotating_weights(docs)).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"), "source",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's address."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, url_rules(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of near copies of each document."""
    return link_documents(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equal row counts, ordered by language, source and length together."""
    text = F.col("text")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs, ["lang", "source", "size"], 8, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document, the fixed limits on them, and the verdict of the voting rules."""
    docs = judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "quality_measures.*", "quality", "accepted").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        basic_failure().alias("base_failed"), (~basic_failure() & F.col("accepted")).alias("kept"), "quality",
    )


def basic_failure() -> Column:
    """Too short, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the others are held out."""
    docs, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of each document, from exact phrases and from notices, wrapped or not."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    notices = template_matches(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("notices"), F.max("containment").alias("score")
    ).withColumnRenamed("doc_id", "owner")
    starts, base = F.transform("phrase_hits", lambda h: h["start"]), F.transform("phrase_hits", lambda h: h["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return (
        phrase_matches(docs).drop("text").join(notices, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
        .select(
            "doc_id", "n_words", F.size("phrase_hits").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
            joined(base).alias("base_labels"), joined(F.concat(base, F.coalesce("notices", none))).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces of each document under a vocabulary file, by default the public one of ``TOKENIZER_DIR``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(vocabulary)).select("doc_id", "n_tokens")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place where a document holds a benchmark passage; clean documents give no row."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_passages(docs, table(spark, tables_dir, "benchmark")).select("doc_id", F.explode("benchmark_hits").alias("hit"))
    return hits.select("doc_id", F.col("hit.item").alias("item_id"), "hit.start", "hit.end", "hit.edits")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of the turns and of the text that counts for the loss."""
    talks = format_conversations(turns)
    lines = F.transform(parse_formatted(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        talks.withColumns({"lines": lines, "trained": trained_text(F.col("segments"))})
        .select(
            "conv_id", F.size("lines").cast("long").alias("n_turns"), F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
            F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector, other-label vectors that score almost as high as each of its nearest same-label ones."""
    return mine_negatives(vectors, "id % 100 = 0")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the plain notations, and the places of all."""
    docs = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id", *[count(kind) for kind in plain],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )


def manifest_proofs(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Each document's proof in the tree over all documents, and whether its text as ``received`` still leads to the root."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", record_digest(*fields, "text").alias("leaf"), record_digest(*fields, "received").alias("received_leaf"))
    proved = prove_rows(leaves, "leaf", "source", "doc_id", height)
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("proof")).alias("folded_root"), "source",
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
