"""Predefined queries that run each operator with its production settings over a full input table.

Each takes a session and a directory of ``<table>.parquet`` files or directories. Where an operator's output is
large or sensitive, the query returns counts and digests instead, which can be used to compare runs.
"""

import os
import warnings
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.filesystem import Location
from postlens.functions.binding import with_column_once
from postlens.llm import chat_windows, mixing, neighbours, packing, spelling
from postlens.llm.credentials import DETECTORS, find_secrets
from postlens.llm.exact_dedup import find_duplicates
from postlens.llm.host_rules import evaluate_documents
from postlens.llm.pseudonyms import pseudonymise
from postlens.llm.quality import score_quality
from postlens.llm.repeats import remove_duplicate_substrings
from postlens.llm.simhash import find_near_duplicates
from postlens.llm.whitening import fit_whitening, whiten
from postlens.sources.tables import escape_glob_path, repartition_if_small

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
PSEUDONYM_SETTING = "spark.postlens.pseudonym.secret"
# Fallback for trial runs when the setting is absent. The key is public, so anyone can reverse its pseudonyms.
DEMO_KEY = "postlens trial run"


class DemoKeyWarning(UserWarning):
    """Pseudonymisation is using the demo key. The CLI rejects this because it persists the output."""


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a full input table. As in ``read_table``, set ``spread`` to repartition small inputs before heavy per-row work."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(escape_glob_path(location.path))
    return repartition_if_small(df, location) if spread else df


def sql_text(name: str) -> str:
    """Return the named query's DuckDB SQL, which serves as an independent reference implementation."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise each document's text, using the session's ``spark.postlens.pseudonym.secret`` as the key."""
    key = spark.conf.get(PSEUDONYM_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        warnings.warn(
            f"Anyone can undo these pseudonyms unless {PSEUDONYM_SETTING} is set",
            DemoKeyWarning,
            2,
        )
    return pseudonymise(
        _read_documents(spark, data_dir).select("doc_id", "text"), key.encode()
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and digests for each conversation, parsed back from its formatted windows."""
    return digest_conversations(read_input(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    return plan_source_mix(_read_documents(spark, data_dir)).drop("key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact duplicates after whitespace normalisation."""
    return find_duplicates(read_input(spark, data_dir, "documents")).drop("key")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_input(spark, data_dir, "embeddings")
    query_vectors = embeddings.where(F.col("vec_id") % 100 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), query_vectors)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return pack_with_checksums(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all findings as kind:start:end.

    A strong finding spans its full match, so the span of an assignment starts at the variable name.
    """
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column, index: Column) -> Column:
        kind = finding["kind"]
        start = F.when(kind.isin(*strong_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = F.array_position(F.array_append(F.lit(strong_kinds), kind), kind)
        return F.struct(
            start.alias("start"),
            rank,
            index,
            kind.alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(findings, to_span))
        formatted = F.transform(
            sorted_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest for each document after removing duplicate 200-byte substrings."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance 2."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, from a model trained on the ``labels`` table."""
    return score_quality(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "labels")
    ).drop("key")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its failed quality rules, and whether it is kept given its source's results."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_documents(_read_documents(spark, data_dir), host="source").select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_verdict",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the documents with the more frequent spelling that it is a variant of."""
    return spelling.group_variants(
        spelling.extract_words(_read_documents(spark, data_dir))
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each vector using the top 16 principal components of all distinct vectors."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings)).select("vec_id", "whitened")


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that preserves the total word count, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mixing.plan_mix(docs, mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS))


def apply_source_mix(docs: DataFrame) -> DataFrame:
    """Resample the documents, emitting each row as many times as ``plan_source_mix`` specifies."""
    return mixing.mix_documents(
        docs, mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS)
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents, replacing each chunk's token ids with a checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_file)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format the conversations, then hash the turns and loss targets parsed back from the windows.

    SHA-256 has no partial aggregation, so unlike formatting, this collects each conversation into a single row.
    """
    windows = chat_windows.format_windows(conversations)
    new_turns = F.filter(
        chat_windows.parse_turns(F.col("text")),
        lambda _, index: index >= F.col("n_repeated"),
    )
    lines = F.transform(
        "fresh",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    targets = chat_windows.extract_targets(F.col("text"), F.col("loss_spans"))
    parsed_window = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join(targets, "").alias("loss"),
    )
    per_conversation = (
        with_column_once(windows, "fresh", new_turns)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_window)).alias("read"),
            F.sum(F.size("fresh")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("read.loss", "")
    return per_conversation.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("read").cast("bigint").alias("n_windows"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents", spread=True)
