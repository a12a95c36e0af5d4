"""Build a season's four raw tables from landed schedule, summary and box score responses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import over
from matchform.operators.game_documents import (
    get_earliest_documents,
    parse_boxscores,
    parse_summaries,
    extract_team_summaries,
    team_totals,
    with_roster_totals,
)
from matchform.operators.rows import union_batches
from matchform.operators.schedule import (
    SCHEDULE_COLUMNS,
    get_completed_games,
    parse_pages,
)
from matchform.operators.skew import lookup_small
from matchform.schemas import SUMMARY_COLUMNS, TEAM_GAME_COLUMNS
from matchform.sources.responses import rejects, clear_usable_bodies
from matchform.sources.scratch import materialize, materialize_table
from matchform.sources.store import build_pushdown_filter


@dataclass(frozen=True)
class SeasonResponses:
    """The parsed schedule pages, summaries and box scores of a season, in one materialized table.

    JSON parsing is the expensive step, so it runs once for all derived tables. Each of them reads
    only the partition and columns it needs.
    """

    parsed: DataFrame

    @classmethod
    def parse(
        cls, pages: DataFrame, summaries: DataFrame, boxscores: DataFrame
    ) -> "SeasonResponses":
        """Parse the three kinds of response in a single job."""
        parsed = union_batches(
            [
                parse_pages(pages, SCHEDULE_COLUMNS),
                parse_summaries(summaries),
                parse_boxscores(boxscores),
            ]
        )
        flagged = clear_usable_bodies(parsed).selectExpr(
            "*", "reason IS NULL AS usable"
        )
        return cls(materialize_table(flagged, partition_by=["usable", "kind"]))

    def between(self, start: date, end: date) -> "SeasonResponses":
        """Filter schedule pages to an inclusive date range, keeping all other responses."""
        in_range = F.col("page_date").between(start, end)
        return SeasonResponses(
            self.parsed.filter((F.col("kind") != "schedule") | in_range)
        )

    def of_kind(self, kind: str) -> DataFrame:
        """Return the usable responses of the given kind."""
        return self.parsed.filter(f"usable AND kind = '{kind}'")

    def rejects(self) -> DataFrame:
        """Return the responses rejected as unusable."""
        return rejects(self.parsed.filter("NOT usable"))

    def schedule(self) -> DataFrame:
        """Return one row per completed regular-season game."""
        return get_completed_games(self.of_kind("schedule"))

    def team_summary(self, schedule: DataFrame) -> DataFrame:
        """Return one summary per scheduled game and team, with ``game_date`` from the schedule."""
        summaries = extract_team_summaries(
            get_earliest_documents(self.of_kind("summary"), "entries")
        )
        with_dates = summaries.join(
            schedule.selectExpr("game_id", "game_date"), "game_id"
        )
        return with_dates.selectExpr("game_id", "game_date", *SUMMARY_COLUMNS)

    def roster_totals(self, schedule: DataFrame) -> DataFrame:
        """Sum player measures per scheduled game and team."""
        boxscores = get_earliest_documents(self.of_kind("boxscore"), "sides")
        return team_totals(boxscores.join(schedule, "game_id", "left_semi"))

    def log_rows(self, season: str) -> DataFrame:
        """Return the season's team games in the schema of the archived log.

        Log order determines which row of a game is treated as the home team, so ``row_id`` numbers
        each game's rows with the scheduled home team first.
        """
        schedule = self.schedule()
        games = team_games(self.team_summary(schedule), self.roster_totals(schedule))
        home_first = ["if(team_id = home_team_id, 0, 1)", "team_id"]
        row_id_expr = f"bigint(row_number() {over(['game_id'], home_first)}) AS row_id"
        return materialize(
            games.join(schedule.drop("game_date"), "game_id")
            .withColumn("season", F.lit(season))
            .selectExpr(row_id_expr, "league_id", "season", *TEAM_GAME_COLUMNS)
        )


def team_games(team_summary: DataFrame, roster_totals: DataFrame) -> DataFrame:
    """Join team summaries with roster totals into one row per game and team."""
    return with_roster_totals(team_summary, roster_totals).selectExpr(
        *TEAM_GAME_COLUMNS
    )


def merge_collected_games(archive: DataFrame, collected: DataFrame) -> DataFrame:
    """Upsert collected games into the archive by ``game_id``, flagging their rows as ``collected``.

    Only archived rows within the collected id range can be replaced, so the anti join is limited
    to those. Both DataFrames must be cheap to re-read.
    """
    game_ids = collected.select("game_id")
    in_range = build_pushdown_filter(game_ids)
    unmatched = lookup_small(
        archive.filter(in_range), game_ids.distinct(), ["game_id"], "left_anti"
    )
    retained = archive.filter(~in_range.eqNullSafe(True)).unionByName(unmatched)
    return retained.selectExpr(*archive.columns, "false AS collected").unionByName(
        collected.selectExpr("*", "true AS collected")
    )
