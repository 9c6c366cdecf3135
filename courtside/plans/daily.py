"""The daily jobs built on the archive: team and player models, sampled
value, the slate, the projection sheet, and the morning and intraday runs.

Dependency order is explicit: allowances are computed before the team model
that uses them, and the sheet is rebuilt from the same as_of features.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import consensus, facts, form, lines, models, pricing, ratings, sampling, slate, vendor
from courtside.operators.models import PLAYER_FEATURES, TEAM_FEATURES
from courtside.plans.archive import Archive
from courtside.sources.sinks import archive_store, export_table, materialize, new_run_folder, replace_date, stored_table


# What a day takes from the season's history. It stays the same all day.
HISTORY_FEATURES = ("offense_hist", "usage", "fppm", "moments", "allowances", "pos_values", "salary_changes", "roster_dim")


class Day:
    """Every as_of feature of one archive, each built once."""

    def __init__(self, archive: Archive, as_of=None, cutoff=None, trials: int = 1000, seed: int = 7):
        self.a = archive
        self.as_of = archive.slate_date(as_of)
        self.cutoff = cutoff
        self.trials = trials
        self.seed = seed

    @property
    def spark(self) -> SparkSession:
        return self.a.spark

    # features kept from the morning for later runs of the day
    def store_features(self, folder: str) -> None:
        """Write the day's salaries, what the season's history gives and both models."""
        export_table(self.salaries.where(F.col("game_date") == F.lit(self.as_of)), f"{folder}/salaries")
        for name in HISTORY_FEATURES:
            export_table(getattr(self, name), f"{folder}/{name}")
        export_table(self.team_model.coefficient_table(self.spark), f"{folder}/team_model")
        export_table(self.player_model.coefficient_table(self.spark), f"{folder}/player_model")

    def use_features(self, folder: str) -> Day:
        """Take all of these from folder; only the day's own lines and minutes are read anew."""
        read = self.spark.read.parquet
        for name in ("salaries", *HISTORY_FEATURES):
            setattr(self, name, read(f"{folder}/{name}"))
        self.team_model = models.from_coefficients(read(f"{folder}/team_model"), TEAM_FEATURES)
        self.player_model = models.from_coefficients(read(f"{folder}/player_model"), PLAYER_FEATURES)
        snapshots = self.a.inputs.line_snapshots.where(F.col("game_date") == F.lit(self.as_of))
        self.lines = materialize(lines.latest_game_lines(snapshots, self.a.inputs.name_aliases, self.cutoff))
        return self

    # history and lines
    @cached_property
    def games_hist(self) -> DataFrame:
        """The season's player games before as_of, computed once: usage, form,
        moments, value ratings, the training set and the team totals all
        read these stored rows."""
        return materialize(self.a.history(self.a.player_games, self.as_of))

    @cached_property
    def offense_hist(self) -> DataFrame:
        return facts.team_offense(self.games_hist)

    @cached_property
    def defense_hist(self) -> DataFrame:
        return facts.team_defense(self.offense_hist)

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(self.a.game_lines(self.cutoff) if self.cutoff is not None else self.a.latest_lines)

    @cached_property
    def salaries(self) -> DataFrame:
        """The main site's salary history up to the day and the day's salaries of both sites, stored once for
        the day's many joins."""
        day = F.lit(self.as_of)
        return materialize(self.a.salaries.where(
            (F.col("game_date") == day) | ((F.col("site") == pricing.MAIN_SITE) & (F.col("game_date") < day))))

    @cached_property
    def dk_salaries(self) -> DataFrame:
        return pricing.main_site(self.salaries)

    @cached_property
    def roster_dim(self) -> DataFrame:
        return materialize(self.a.roster_dim)

    @cached_property
    def lines_today(self) -> DataFrame:
        return self.lines.where(F.col("game_date") == F.lit(self.as_of))

    @cached_property
    def matchups_today(self) -> DataFrame:
        return lines.matchups(self.lines).where(F.col("game_date") == F.lit(self.as_of))

    # ratings
    @cached_property
    def offense_rates(self) -> DataFrame:
        return ratings.offense_per48(self.offense_hist)

    @cached_property
    def allowances(self) -> DataFrame:
        return materialize(ratings.defense_allowances(self.defense_hist, self.offense_rates))

    @cached_property
    def slate_teams(self) -> DataFrame:
        return (
            self.dk_today.where(F.col("team").isNotNull()).select("team").distinct()
        )

    @cached_property
    def pos_values(self) -> DataFrame:
        priced = pricing.priced_player_games(self.games_hist, self.dk_salaries)
        return ratings.value_by_position(priced, self.slate_teams)

    @cached_property
    def ratio_projection(self) -> DataFrame:
        return ratings.team_projection_ratio(self.offense_hist, self.defense_hist, self.matchups_today)

    # form
    @cached_property
    def usage(self) -> DataFrame:
        return form.season_usage(self.games_hist)

    @cached_property
    def fppm(self) -> DataFrame:
        return form.form_fppm(self.games_hist)

    @cached_property
    def moments(self) -> DataFrame:
        return form.stat_moments(self.games_hist)

    # salaries and minutes
    @cached_property
    def dk_today(self) -> DataFrame:
        return self.dk_salaries.where(F.col("game_date") == F.lit(self.as_of))

    @cached_property
    def fd_today(self) -> DataFrame:
        return self.salaries.where((F.col("site") == "fd") & (F.col("game_date") == F.lit(self.as_of)))

    @cached_property
    def feeds_today(self) -> DataFrame:
        """The day's minutes-feed rows, as fetched by the cutoff if one is set.
        Filtering the date first keeps the daily job to the day's rows."""
        f = self.a.inputs.minutes_feeds.where(F.col("game_date") == F.lit(self.as_of))
        if self.cutoff is not None:
            f = f.where(F.col("fetched_at") <= F.lit(str(self.cutoff)).cast("timestamp"))
        return f

    @cached_property
    def minutes_today(self) -> DataFrame:
        return consensus.minutes_consensus(self.feeds_today, self.a.inputs.name_aliases)

    @cached_property
    def sheets_today(self) -> DataFrame:
        """The day's rows of the vendor sheets, keyed."""
        i = self.a.inputs
        sheets = i.vendor_sheets.where(F.col("game_date") == F.lit(self.as_of))
        return vendor.keyed_sheets(sheets, i.position_aliases, i.name_aliases)

    @cached_property
    def vendor_today(self) -> DataFrame:
        return consensus.vendor_value(self.feeds_today, self.a.inputs.name_aliases, self.dk_today)

    @cached_property
    def salary_changes(self) -> DataFrame:
        return pricing.salary_change(self.dk_salaries, self.as_of)

    # team model
    @cached_property
    def team_training(self) -> DataFrame:
        tg = lines.team_games_with_lines(self.offense_hist, self.lines)
        allow = self.allowances.select(F.col("team").alias("__at"), F.col("fp").alias("opp_fp_allowance"))
        return materialize(tg.join(allow, tg["opp"] == allow["__at"], "left").drop("__at"))

    @cached_property
    def team_model(self) -> models.FittedModel:
        return models.fit_ols(self.team_training, TEAM_FEATURES)

    @cached_property
    def team_model_projection(self) -> DataFrame:
        lt = self.lines_today.select("team", "opp", "team_total")
        allow = self.allowances.select(F.col("team").alias("__at"), F.col("fp").alias("opp_fp_allowance"))
        rows = lt.join(allow, lt["opp"] == allow["__at"], "left").drop("__at")
        return self.team_model.predict(rows, "team_fp_model").select(
            "team", "opp", "opp_fp_allowance", "team_total", "team_fp_model"
        )

    # player model
    @cached_property
    def training_set(self) -> DataFrame:
        g = self.games_hist.select("game_id", "player", "team", "opp", "game_date", "fp", "mp")
        ln = self.lines.select(F.col("team").alias("__lt"), F.col("game_date").alias("__ld"), "team_total")
        g = g.join(ln, (g["team"] == ln["__lt"]) & (g["game_date"] == ln["__ld"]), "inner").drop("__lt", "__ld")
        allow = self.allowances.select(F.col("team").alias("__at"), F.col("fp").alias("opp_fp_allowance"))
        g = g.join(allow, g["opp"] == allow["__at"], "left").drop("__at")
        us = self.usage.select(F.col("player").alias("__up"), "usg")
        fp = self.fppm.select(F.col("player").alias("__fp"), "fppm")
        g = g.join(us, g["player"] == us["__up"], "left").drop("__up")
        g = g.join(fp, g["player"] == fp["__fp"], "left").drop("__fp")
        return materialize(g.where(F.col("mp") > 5).select(
            "game_id", "player", "team", "game_date", "fp", "mp", "usg", "fppm", "team_total", "opp_fp_allowance"
        ))

    @cached_property
    def player_model(self) -> models.FittedModel:
        return models.fit_ols(self.training_set, PLAYER_FEATURES)

    # sampler, slate and sheet
    @cached_property
    def sampled(self) -> DataFrame:
        return sampling.sampled_value(self.moments, self.dk_today, self.minutes_today, self.trials, self.seed)

    @cached_property
    def slate(self) -> DataFrame:
        return slate.assemble_slate(
            self.dk_today, self.fd_today, self.roster_dim, self.matchups_today, self.lines_today,
            self.minutes_today, self.ratio_projection, self.team_model_projection, self.salary_changes,
            self.usage, self.fppm, self.allowances, self.sampled, self.pos_values, self.vendor_today,
        )

    @cached_property
    def sheet(self) -> DataFrame:
        scored = self.player_model.predict(self.slate, "model_fp")
        return slate.ranked(slate.blend(scored))

    @cached_property
    def blended(self) -> DataFrame:
        """Model and vendor projections for every priced player with projected
        minutes above 5, whatever their position or matchup."""
        s = self.dk_today.select("player", "team", F.col("salary").alias("dk_salary"))
        mins = self.minutes_today.select(F.col("player").alias("__mp"), "mp")
        s = s.join(mins, s["player"] == mins["__mp"], "inner").drop("__mp").where(F.col("mp") > 5)
        m = self.matchups_today.select(F.col("team").alias("__mt"), "opp")
        s = s.join(m, s["team"] == m["__mt"], "left").drop("__mt")
        lt = self.lines_today.select(F.col("team").alias("__lt"), "team_total")
        s = s.join(lt, s["team"] == lt["__lt"], "left").drop("__lt")
        allow = self.allowances.select(F.col("team").alias("__at"), F.col("fp").alias("opp_fp_allowance"))
        s = s.join(allow, s["opp"] == allow["__at"], "left").drop("__at")
        us = self.usage.select(F.col("player").alias("__up"), "usg")
        fp = self.fppm.select(F.col("player").alias("__fp"), "fppm")
        s = s.join(us, s["player"] == us["__up"], "left").drop("__up")
        s = s.join(fp, s["player"] == fp["__fp"], "left").drop("__fp")
        v = self.vendor_today.select(F.col("player").alias("__vp"), "vendor_fp")
        s = s.join(v, s["player"] == v["__vp"], "left").drop("__vp")
        s = self.player_model.predict(s, "model_fp")
        out = slate.ranked(slate.blend(s))
        return out.select("player", "dk_salary", "mp", "model_fp", "vendor_fp", "model_value",
                          "blend_fp", "blend_value", "rank")


def _day(spark, folder, as_of=None, **kw) -> Day:
    return Day(Archive(spark, folder), as_of, **kw)


def team_projection_model(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Least-squares team projection for the slate's teams."""
    return _day(spark, folder, as_of).team_model_projection


def training_set(spark: SparkSession, folder: str, as_of=None, store: str | None = None) -> DataFrame:
    """Player-game rows with the player model's season features, written as a
    table at ``store`` (default: a fresh run folder). Returns the stored rows."""
    return stored_table(_day(spark, folder, as_of).training_set, store or new_run_folder(spark, "training_set"))


def player_model_fit(spark: SparkSession, folder: str, as_of=None, store: str | None = None) -> DataFrame:
    """Coefficients of the pooled player model, one row per term. The fitted
    MLlib pipeline is saved under ``store``/model and the coefficient table
    under ``store``/coefficients (default: a fresh run folder); returns the
    stored coefficient table."""
    store = store or new_run_folder(spark, "player_model")
    model = _day(spark, folder, as_of).player_model
    model.save(os.path.join(store, "model"))
    return stored_table(model.coefficient_table(spark), os.path.join(store, "coefficients"))


def sampled_value(spark: SparkSession, folder: str, as_of=None, trials: int = 1000, seed: int = 7) -> DataFrame:
    """Mean simulated score per player and its value per $1,000."""
    return _day(spark, folder, as_of, trials=trials, seed=seed).sampled


def build_slate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The day's slate with its 19 feature columns."""
    return _day(spark, folder, as_of).slate


def stored_sheet(day: Day, store: str | None = None) -> DataFrame:
    """Write the day's sheet under its date, replacing an earlier one, and
    return the stored rows. Other dates' sheets stay as they are."""
    path = store or f"{archive_store(day.spark, day.a.folder)}/sheets"
    replace_date(day.sheet, path, day.as_of)
    return day.spark.read.schema(day.sheet.schema).parquet(f"{path}/game_date={day.as_of}")


def projection_sheet(spark: SparkSession, folder: str, as_of=None, store: str | None = None) -> DataFrame:
    """The daily sheet: the slate with model and blended projections, ranked,
    stored under its date in ``store`` (by default the archive's)."""
    return stored_sheet(_day(spark, folder, as_of), store)


def blend_projections(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Model and vendor projections blended per priced player, ranked."""
    return _day(spark, folder, as_of).blended
