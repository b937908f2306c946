"""Secret scanning that links the parts of a credential, using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.binding import let, with_column_once
from postlens.llm.documents import row_id, text_or_empty
from postlens.llm.steps import checkpoint_step

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part.

    Group 1 of ``pattern`` captures the part and must end where the full match ends. Matches are leftmost
    and non-overlapping; those whose part is shorter than ``shortest`` are then dropped.
    A ``weak`` part is too common to report on its own.
    """

    kind: str
    role: str
    pattern: str
    shortest: int = 1
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "([A-Za-z0-9+/_.=-]+)"
_BASE64 = "[A-Za-z0-9+/]"
_SCHEME = r"(?:https?|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|ldaps?|s3|s?ftp|smtp|ssh)://"
_PORT = r"(?::\d{1,5})?"
_URL_USER = r"[\w.%+-]"
_URL_PASSWORD = r"""[^\s/@"<>{}]++"""
_URL_LOGIN = f"{_URL_USER}*+(?::{_URL_PASSWORD})?@"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}",
        6,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]+)", 20),
    Detector("hex", SECRET, "([0-9a-f]{24,})"),
    Detector(
        "passcode",
        SECRET,
        f"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|key|secret|token){_ASSIGNMENT}{_VALUE}",
        shortest=3,
        weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*\d)(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])"
        rf"({_BASE64}+={{0,2}})",
        weak=True,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|(?:client|key|app)_?id){_ASSIGNMENT}([\w.@-]+)",
        shortest=2,
        weak=True,
    ),
    Detector(
        "url", ENDPOINT, rf"({_SCHEME}(?!{_URL_LOGIN})[\w.-]*\w{_PORT})", weak=True
    ),
    Detector(
        "ip",
        ENDPOINT,
        rf"(?<![\w./@])(\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\w){_PORT})",
        weak=True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}([a-z][\w-]*\.[\w.-]*\w{_PORT})",
        weak=True,
    ),
    # The three parts of a connection string, scheme://user:password@host.
    Detector(
        "account",
        IDENTIFIER,
        f"://({_URL_USER}++)(?=(?::{_URL_PASSWORD})?@)",
        weak=True,
    ),
    Detector(
        "passcode",
        SECRET,
        f"://{_URL_USER}*+:({_URL_PASSWORD})(?=@)",
        shortest=3,
        weak=True,
    ),
    Detector("host", ENDPOINT, rf"://{_URL_LOGIN}([\w.-]*\w{_PORT})", weak=True),
)

# A scope ends at a blank line, a line of dashes or a section heading in brackets.
_SCOPE_BREAK = Detector(
    "break", "break", r"(\n[\x20\t]*+(?:-{3,}|\[[^\]\n]++\])?[\x20\t\r]*+)(?=\n)"
)
_FINDINGS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, kind: string, role: string, partners: array<bigint>,"
    " match_start: bigint>>"
)


def find_secrets(
    docs: DataFrame, reach: int = 300, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Find access identifiers, secrets and endpoints, and link those that belong together.

    A secret and an identifier or endpoint are partners if they are in the same scope (a paragraph or a
    section of a configuration file), do not overlap, and are at most ``reach`` code points apart. Strong
    parts are always reported. A weak part is reported only if it has a partner and overlaps no strong part.

    Returns one row per input row: ``doc_id`` and ``findings``, sorted by start offset and then by
    detector order. A finding has ``start``, ``end`` (exclusive), ``kind``, ``role``, ``partners`` (the
    start offsets of its linked parts) and ``match_start`` (the start of the full match, such as the name
    that a secret is assigned to). Texts are never shuffled, and the output contains no secret values.

    A null text is treated as empty and has no findings. Texts and parts may be of any length. Each row is
    scanned independently, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    scanned = checkpoint_step(_scan_documents(docs, detectors))
    linked_parts = _link_credential_parts(_explode_matches(scanned, detectors), reach)
    fields = F.struct(
        "start", "detector", "end", "kind", "role", "partners", "match_start"
    )
    sorted_findings = F.sort_array(F.collect_list(fields))
    findings_by_row = linked_parts.groupBy("row").agg(
        F.transform(
            sorted_findings, lambda finding: finding.dropFields("detector")
        ).alias("findings")
    )
    findings = F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA)).alias(
        "findings"
    )
    return scanned.join(findings_by_row, "row", "left").select("doc_id", findings)


def _scan_documents(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each row's ``matches``. Secondary detectors run only if a secret or strong detector matches."""
    detectors_by_id = dict(enumerate([*detectors, _SCOPE_BREAK]))
    primary_ids = [
        i
        for i, detector in enumerate(detectors)
        if detector.role == SECRET or not detector.weak
    ]
    primary_matches = F.concat(
        *(_find_matches(i, detectors_by_id[i]) for i in primary_ids)
    )
    secondary_matches = [
        _find_matches(i, detector)
        for i, detector in detectors_by_id.items()
        if i not in primary_ids
    ]
    texts = with_column_once(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        "leads",
        primary_matches,
    )
    matches = F.when(F.size("leads") > 0, F.concat("leads", *secondary_matches))
    return texts.select("doc_id", row_id(), matches.alias("matches"))


def _find_matches(detector_id: int, detector: Detector) -> Column:
    """Return each match's end offset relative to the previous match's end, its part length and its full length."""

    def get_lengths(texts: Column) -> Column:
        return F.transform(texts, lambda text: F.length(text))

    def build_matches(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(F.split("text", detector.pattern), 1, F.size(match_lengths))
        )
        part_lengths = get_lengths(
            F.regexp_extract_all("text", F.lit(detector.pattern), 1)
        )
        zipped = F.arrays_zip(
            F.array_repeat(F.lit(detector_id), F.size(match_lengths)).alias("detector"),
            F.sequence(F.lit(1), F.size(match_lengths)).alias("ordinal"),
            F.zip_with(
                gap_lengths, match_lengths, lambda gap, length: gap + length
            ).alias("advance"),
            part_lengths.alias("length"),
            match_lengths.alias("whole"),
        )
        matches = zipped.cast(
            "array<struct<detector: int, ordinal: int, advance: int, length: int, whole: int>>"
        )
        return F.when(F.size(match_lengths) > 0, matches).otherwise(F.array())

    return let(
        get_lengths(F.regexp_extract_all("text", F.lit(detector.pattern), 0)),
        build_matches,
    )


def _explode_matches(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per credential part, with its span and ``scope`` index."""

    def get_detector_field(field: str) -> Column:
        return F.get(
            F.lit([getattr(detector, field) for detector in detectors]), "detector"
        ).alias(field)

    detector_window = Window.partitionBy("row", "detector").orderBy("ordinal")
    document_window = Window.partitionBy("row").orderBy("end")
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum("advance").over(detector_window))
        .withColumn(
            "scope",
            F.count_if(F.col("detector") == len(detectors)).over(document_window),
        )
        .where(F.col("length") >= get_detector_field("shortest"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("whole"))
        .select(
            "row",
            "scope",
            "match_start",
            "start",
            "end",
            "detector",
            *map(get_detector_field, ("kind", "role", "weak")),
        )
    )


def _link_credential_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the parts to report, with their ``partners``.

    The interval join runs as an equi-join on offset bins of width ``reach``. Parts from the same detector
    do not overlap, so the number of parts per bin is bounded regardless of text length.
    """
    start = F.col("start")
    end = F.col("end")
    neighbour = F.col("near")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(lower / max(reach, 1)), F.floor(upper / max(reach, 1)))
        ).alias("cell")

    binned = parts.select(
        "row",
        "scope",
        explode_bins(start, end),
        F.struct("start", "end", "role", "weak").alias("near"),
    )
    candidate_pairs = parts.select("*", explode_bins(start - reach, end + reach)).join(
        binned, ["row", "scope", "cell"]
    )
    gap = F.greatest(neighbour["start"] - end, start - neighbour["end"])
    is_partner = gap.between(0, reach) & (
        (F.col("role") == SECRET) != (neighbour["role"] == SECRET)
    )
    linked = (
        candidate_pairs.where(is_partner | (gap < 0))
        .groupBy(*parts.columns)
        .agg(
            F.sort_array(F.collect_set(F.when(is_partner, neighbour["start"]))).alias(
                "partners"
            ),
            F.bool_or((gap < 0) & ~neighbour["weak"]).alias("is_covered"),
        )
    )
    return linked.where(
        ~F.col("weak") | ((F.size("partners") > 0) & ~F.col("is_covered"))
    )
