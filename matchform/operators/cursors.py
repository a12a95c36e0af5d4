"""Validate schedule crawls using the pagination cursor that links each page to the next."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from matchform.functions.json_fields import json_date
from matchform.operators.rows import keep_first, summarize, union_batches
from matchform.sources.responses import document_field, parse_responses, usable

_VISIT_SCHEMA = pa.schema(
    {
        "league_id": pa.int64(),
        "step": pa.int32(),
        "page_date": pa.date32(),
        "seq": pa.int64(),
        "outcome": pa.string(),
    }
)


def _parse_cursors(pages: DataFrame) -> DataFrame:
    parsed = parse_responses(
        pages, "schedule", cursor=json_date(document_field("nextStartDate"))
    )
    return usable(parsed).selectExpr("league_id", "page_date", "seq", "cursor")


def find_cursor_anomalies(pages: DataFrame) -> DataFrame:
    """Return pages that were fetched more than once or whose cursor points to an earlier date."""
    page_stats = summarize(
        _parse_cursors(pages),
        ["league_id", "page_date"],
        fetches="count(*)",
        back_to="min(if(cursor < page_date, cursor, NULL))",
    )
    return page_stats.filter("fetches > 1 OR back_to IS NOT NULL")


def walk_cursors(pages: DataFrame, start: date, end: date) -> DataFrame:
    """Follow each league's next-page cursors from ``start`` until the chain ends, breaks or loops.

    Responses are first deduplicated to one cursor per league and date, so a league's row count is
    bounded by the number of dates regardless of refetches. Traversal is inherently sequential, and
    a join per step would need one stage per page; instead, all leagues run in parallel in one stage.
    """

    def walk_league(league_pages: pa.Table) -> pa.Table:
        league_id = league_pages["league_id"][0].as_py()
        links = {
            page["page_date"]: (page["seq"], page["cursor"])
            for page in league_pages.to_pylist()
        }
        visits, page_date, outcome = {}, start, "next"
        while outcome == "next":
            seq, cursor = links.get(page_date, (None, None))
            if seq is None:
                outcome = "missing"
            elif cursor in (None, page_date):
                outcome = "end"
            elif cursor > end:
                outcome = "past_end"
            elif cursor in visits:
                outcome = "loop"
            visits[page_date] = (league_id, len(visits) + 1, page_date, seq, outcome)
            page_date = cursor
        return pa.table(list(zip(*visits.values(), strict=True)), schema=_VISIT_SCHEMA)

    first_fetches = keep_first(
        _parse_cursors(pages), ["league_id", "page_date"], ["seq"]
    )
    # Include leagues with no usable pages so that they still get a row for the first step.
    leagues = pages.select("league_id").distinct()
    by_league = union_batches([first_fetches, leagues]).groupBy("league_id")
    return by_league.applyInArrow(walk_league, from_arrow_schema(_VISIT_SCHEMA))
