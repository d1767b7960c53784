"""Find credentials in texts, and tell published examples from live-looking ones by who holds them.

A key from a tutorial turns up with many owners; a leaked one stays with its owner, however often that owner
copies it. Candidates are therefore counted over the whole corpus by distinct owner and repository. Only
their hashes are shuffled or stored, and only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    encode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from yieldmart.functions.columns import ColumnLike, as_column, record
from yieldmart.llm.corpus import (
    join_results,
    digest,
    let,
    merge_spans,
    temp_column_name,
    text_key,
    text_or_empty,
)
from yieldmart.operators.joins import join_lookup
from yieldmart.sinks.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class Detector:
    """A kind of secret: the ``group`` that ends each match of ``pattern``, if it has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# These are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
# These shapes are common in manuals, so they are reported only where they are specific to their owner.
OWNER_DETECTORS = (
    Detector(
        "prefixed", r"(?:gh[opsu]_|glpat-|xox[abp]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    Detector("bearer", r"Bearer +([A-Za-z0-9+/_.=-]{20,})", 1),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]{8,})(?=@)", 1),
)
DETECTORS = (*BASE_DETECTORS, *OWNER_DETECTORS)

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
PLACEHOLDER = "[REDACTED]"

# The size of a text in the unit of the spans: code points for a report, and bytes for cutting.
SizeOf = Callable[[Column], Column]


def _find_matches(text: Column, detector: Detector, size_of: SizeOf) -> Column:
    """A detector's matches in order. Each has its ``advance``, the distance from the previous end to its own.

    Matches that are too short stay, without a hash, because they take up room.
    """

    def measured(match: Column, gap: Column) -> Column:
        return record(match=match, advance=size_of(gap) + size_of(match))

    def described(item: Column, place: Column) -> Column:
        return record(
            detector=DETECTORS.index(detector),
            place=place,
            advance=item.found.advance,
            length=size_of(item.secret),
            match_length=size_of(item.found.match),
            secret_hash=when(
                length(item.secret) >= detector.min_length, digest(item.secret)
            ),
        )

    pattern = lit(detector.pattern)
    found = zip_with(
        regexp_extract_all(text, pattern, 0), split(text, detector.pattern), measured
    )
    secrets = regexp_extract_all(text, pattern, detector.group)
    paired = zip_with(
        found, secrets, lambda one, secret: record(found=one, secret=secret)
    )
    listed = transform(
        F.filter(paired, lambda item: item.secret.isNotNull()), described
    )
    return when(text.rlike(detector.pattern), listed).otherwise(array())


def _extract_candidates(
    docs: DataFrame, owner: ColumnLike, repository: ColumnLike, size_of: SizeOf
) -> DataFrame:
    texts = docs.select(
        text_or_empty().alias("text"),
        text_key().alias("key"),
        struct(as_column(owner).alias("owner")).alias("owner"),
        struct(as_column(repository).alias("repository")).alias("repository"),
    )
    found = concat(
        *[_find_matches(col("text"), detector, size_of) for detector in DETECTORS]
    )
    return texts.select("key", "owner", "repository", inline(found))


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories per secret. Each level is summed up before its shuffle."""
    holders = (
        candidates.filter(col("secret_hash").isNotNull())
        .select("secret_hash", "owner", "repository")
        .distinct()
    )
    per_owner = holders.groupBy("secret_hash", "owner").count()
    return per_owner.groupBy("secret_hash").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _locate_spans(candidates: DataFrame) -> DataFrame:
    """The spans of each distinct text. Copies are merged first, so a window never exceeds one text."""
    end = F.sum("advance").over(Window.partitionBy("key", "detector").orderBy("place"))
    spans = (
        candidates.drop("owner", "repository")
        .distinct()
        .withColumn("end", end.cast("int"))
    )
    starts = {
        "start": col("end") - col("length"),
        "match_start": col("end") - col("match_length"),
    }
    return spans.filter(col("secret_hash").isNotNull()).withColumns(starts)


def _build_findings(
    candidates: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    is_example = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    with ScratchSpace(candidates.sparkSession, "secret-candidates") as scratch:
        candidates = scratch.keep(candidates)
        spans = join_lookup(
            _locate_spans(candidates),
            _count_owners_and_repositories(candidates),
            "secret_hash",
        ).withColumn("is_example", is_example)
        reported = spans.filter(
            (col("detector") < len(BASE_DETECTORS)) | ~col("is_example")
        )
        return materialize(
            reported.drop("secret_hash", "place", "advance", "length", "match_length"),
            "secret-spans",
        )


def scan_secrets(
    docs: DataFrame,
    owner: ColumnLike = "source",
    repository: ColumnLike = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Every row of ``docs`` with the ``secrets`` in its ``text``, ordered by start and then by detector.

    A secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the number of ``owners``
    and ``repositories`` that hold the same value, and ``is_example`` if both reach their thresholds.
    ``match_start`` is where its whole match begins, such as the keyword before an assigned value.

    A null or empty text has no secrets, and long texts are scanned whole. A null owner or repository
    counts as one more of them. Repeated rows stay and add no holder. An empty table gives no rows. Other
    columns pass through, except that one named ``secrets`` is replaced.
    """
    kind = array(*[lit(detector.kind) for detector in DETECTORS])[
        col("detector")
    ].alias("kind")
    span = struct(
        "start",
        "detector",
        "end",
        kind,
        "owners",
        "repositories",
        "is_example",
        "match_start",
    )
    findings = _build_findings(
        _extract_candidates(docs, owner, repository, length),
        example_owners,
        example_repositories,
    )
    per_text = findings.groupBy("key").agg(
        sort_array(collect_list(span)).alias("secrets")
    )
    return join_results(docs, text_key(), per_text).withColumn(
        "secrets", coalesce("secrets", array())
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans of bytes. A cut by code points would walk the text from its start for every span."""

    def between_spans(data: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        stops = array_append(spans.start, length(data))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
        )

    return concat_ws(PLACEHOLDER, let(encode(text, "UTF-8"), between_spans))


def redact_secrets(
    docs: DataFrame,
    owner: ColumnLike = "source",
    repository: ColumnLike = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
    keep_examples: bool = False,
) -> DataFrame:
    """``docs`` with each span that :func:`scan_secrets` reports replaced by :data:`PLACEHOLDER`.

    Overlapping spans become one placeholder. With ``keep_examples``, widely copied values stay even if a
    base detector found them. Texts without a secret, null ones too, and all other columns are unchanged.
    """
    findings = _build_findings(
        _extract_candidates(docs, owner, repository, octet_length),
        example_owners,
        example_repositories,
    )
    if keep_examples:
        findings = findings.filter(~col("is_example"))
    name = temp_column_name("spans")
    text, spans = col("text"), col(name)
    redacted = when(spans.isNull(), text).otherwise(_redact_spans(text, spans))
    return (
        join_results(docs, text_key(), merge_spans(findings, name))
        .withColumn("text", redacted)
        .drop(name)
    )
