"""Extract a web page's main text by diffing it against the pages with the nearest URLs.

Adjacent pages on a host share a template. Each page is therefore paired with its neighbours in URL
path order (its ``partners``), their lines are aligned by longest common subsequence, and the shared
lines are removed. Several neighbours vote, so a single near-duplicate cannot erase an article.
If a host interleaves templates across paths, pages that start with the same menu are grouped.

Diffing cannot detect boilerplate that varies between pages, such as reader comments, and a page may
have no neighbours. The remaining lines are therefore also filtered by their region in the markup.

Pairing shuffles only a page's *outline*, which takes a few bytes per line. Each host can span
multiple range partitions, so any amount of host skew is tolerated.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames
from kerbflow.llm.alignment import find_lcs_positions
from kerbflow.llm.html_lines import Line, PageRegion, extract_lines
from kerbflow.session import settled

# A line is part of the template if most neighbours have it, or at least this many (e.g. at the
# boundary of two site sections). A marked article requires a unanimous vote of at least this many.
MIN_TEMPLATE_VOTES = 3
# A neighbour that contains more than this fraction of a page's content may be a revision of it.
REVISION_OVERLAP_THRESHOLD = 0.8

_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("length", "<u4"), ("zone", "u1")])
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:]*+)[^/?#]*+([^#]*+)"
)


def extract_main_text(
    pages: DataFrame,
    reach: int = 3,
    trust_markup: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``text`` (content lines joined by spaces) and ``n_shared_lines`` (template line count).

    Each page is compared with the ``reach`` pages before and after it on the same host. Pages with
    the same path are ordered by a hash of their HTML, and pages with identical HTML count once. If
    ``trust_markup`` is false, lines are selected by diffing alone.

    Null or empty HTML produces an empty text. A page whose URL is null or has no host has no
    neighbours. Duplicate rows get the same result.
    """
    url = frames.text_or_empty(url_col)
    markup = frames.text_or_empty(html_col)
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    digest = F.xxhash64(markup)
    pages_with_host = pages.select(
        host, digest, F.regexp_extract(url, _URL_PATTERN, 2), markup
    )
    pages_with_host = pages_with_host.toDF("host", "digest", "path", "html").filter(
        "host != ''"
    )

    def kernel(batches: frames.Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_size(batches, "html"):
            rows = zip(batch["html"].tolist(), batch["template"].tolist())
            yield list(zip(*(_extract_page_text(*row, trust_markup) for row in rows)))

    templates = _detect_templates(_build_outlines(pages_with_host, trust_markup), reach)
    pages, template_col = frames.join_lookup(pages, [host, digest], templates)
    inputs = {"html": markup, "template": F.col(template_col)}
    schema = "text string, n_shared_lines long"
    return frames.with_computed_columns(pages, kernel, schema, **inputs).drop(
        template_col
    )


def _build_outlines(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Return the ``outline``, first ``path`` and ``layout`` for each ``host`` and ``digest``.

    The layout is the hash of the page's first line, provided that line is boilerplate and enough
    other pages on the host start with it.
    """

    def build_outline_and_layout(markup: str) -> tuple[bytes, bytes]:
        lines = extract_lines(markup)
        records = [
            (xxhash.xxh3_64_intdigest(f"{block} {text}".encode()), len(text), region)
            for text, block, region in _apply_markup_policy(lines, trust_markup)
        ]
        outline = np.array(records, _OUTLINE_DTYPE)
        starts_with_boilerplate = bool(lines) and lines[0].zone == PageRegion.FURNITURE
        return outline.tobytes(), (
            outline["hash"][:1].tobytes() if starts_with_boilerplate else b""
        )

    def kernel(batches: frames.Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_size(batches, "html"):
            yield list(zip(*map(build_outline_and_layout, batch["html"].tolist())))

    pages = frames.with_computed_columns(
        pages, kernel, "outline binary, layout binary", html=F.col("html")
    )
    unique_pages = pages.groupBy("host", "digest", "outline", "layout").agg(
        F.min("path").alias("path")
    )
    unique_pages = settled(unique_pages)
    layout_counts = frames.prepare_for_skew_join(
        unique_pages.groupBy("host", "layout").count()
    )
    pages_with_counts = unique_pages.join(layout_counts, ["host", "layout"])
    layout = F.when(F.col("count") > MIN_TEMPLATE_VOTES, F.col("layout")).otherwise(
        F.lit(b"")
    )
    return pages_with_counts.withColumn("layout", layout).drop("count")


def _detect_templates(outlines: DataFrame, reach: int) -> DataFrame:
    """Return the indices of the template lines for each ``host`` and ``digest``."""

    def kernel(batches: frames.Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_size(batches, "own"):
            yield [
                list(
                    map(
                        _find_shared_lines,
                        batch["own"].tolist(),
                        batch["partners"].tolist(),
                    )
                )
            ]

    exploded = _with_row_number(
        outlines, "host", "layout", "path", "digest"
    ).withColumn("step", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
    paired = exploded.groupBy("host", F.col("number") + F.col("step")).agg(
        F.expr("max((digest, outline)) FILTER (WHERE step = 0) AS own"),
        F.expr("collect_list(outline) FILTER (WHERE step != 0) AS partners"),
    )
    inputs = {"own": F.col("own.outline"), "partners": F.col("partners")}
    paired = paired.filter("own IS NOT NULL")
    aligned = frames.with_computed_columns(paired, kernel, "lines array<int>", **inputs)
    return settled(aligned.select("host", "own.digest", "lines"))


def _with_row_number(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add a consecutive row ``number``, collecting only one summary row per partition."""
    sorted_rows = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    id_columns = {
        "part": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    sorted_rows = settled(sorted_rows.withColumns(id_columns))
    partition_stats = (
        sorted_rows.groupBy("part")
        .agg(F.count("*"), F.min("number"))
        .toArrow()
        .sort_by("part")
    )
    partition_ids, row_counts, min_ids = arrays.to_numpy_columns(
        partition_stats, *partition_stats.column_names
    )
    offsets = pa.table(
        {
            "part": partition_ids,
            "shift": arrays.lengths_to_offsets(row_counts)[:-1] - min_ids,
        }
    )
    rows_with_offsets = sorted_rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "part"
    )
    return rows_with_offsets.withColumn("number", F.col("number") + F.col("shift"))


def _find_shared_lines(own: bytes, partners: list[bytes]) -> list[int]:
    """Align a page's outline with each neighbour's and select the template line indices by vote."""
    lines = np.frombuffer(own, _OUTLINE_DTYPE)
    is_content = _select_content_lines(lines["zone"])
    hashes = lines["hash"].tolist()
    matches = np.zeros((len(partners), len(lines)), bool)
    for row, partner in zip(matches, partners):
        row[
            find_lcs_positions(
                hashes, np.frombuffer(partner, _OUTLINE_DTYPE)["hash"].tolist()
            )
        ] = True

    # Duplicates reveal nothing about the template. Revisions vote only if no neighbour is unrelated.
    weights = lines["length"] * is_content
    overlap = matches @ weights
    is_unrelated = overlap <= REVISION_OVERLAP_THRESHOLD * weights.sum()
    voter_matches = matches[
        is_unrelated if is_unrelated.any() else overlap < weights.sum()
    ]
    votes = voter_matches.sum(axis=0)
    num_voters = len(voter_matches)

    is_marked = is_content & (lines["zone"] > PageRegion.UNMARKED)
    is_unanimous = (
        is_marked & (votes == num_voters) & (num_voters >= MIN_TEMPLATE_VOTES)
    )
    # If most of an article is shared, the neighbours are revisions of it.
    is_unanimous &= (
        2 * lines["length"][is_unanimous].sum() < lines["length"][is_marked].sum()
    )
    is_shared = np.where(
        is_marked,
        is_unanimous,
        (2 * votes > num_voters) | (votes >= MIN_TEMPLATE_VOTES),
    )
    return np.flatnonzero(is_shared).tolist()


def _extract_page_text(
    markup: str, template_indices: list[int] | None, trust_markup: bool
) -> tuple[str, int]:
    """Return a page's main text and the number of template lines removed by diffing."""
    lines = _apply_markup_policy(extract_lines(markup), trust_markup)
    template_indices = template_indices or []
    keep_mask = _select_content_lines(np.array([line.zone for line in lines], int))
    keep_mask[template_indices] = False
    return " ".join(line.text for line in compress(lines, keep_mask)), len(
        template_indices
    )


def _apply_markup_policy(lines: list[Line], trust_markup: bool) -> list[Line]:
    return (
        lines
        if trust_markup
        else [line._replace(zone=PageRegion.UNMARKED) for line in lines]
    )


def _select_content_lines(regions: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in the page's most specific region, excluding boilerplate."""
    return regions == regions.max(initial=PageRegion.UNMARKED)
