"""SQL statements (DuckDB dialect) of what the jobs return, written
independently of the Spark plans and run over the same input tables
registered as views under their own names. Tests compare each job with its
statement; the statements are built from the shared fragments below.
"""

from __future__ import annotations

# -- shared fragments -----------------------------------------------------------


def player_key_sql(x: str) -> str:
    """Cleaned player name: accents folded, text from ' (' cut, white space
    (with non-breaking spaces) trimmed and collapsed, lower case."""
    folded = f"strip_accents(translate({x}, 'đĐłŁøØ', 'dDlLoO'))"
    cut = f"split_part({folded}, ' (', 1)"
    trimmed = f"regexp_replace({cut}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '[\\s\\x{{00A0}}]+', ' ', 'g'))"


def team_key_sql(x: str) -> str:
    trimmed = f"regexp_replace({x}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '^(@ |vs\\. |vs |at )', '', 'i'))"


def round_even_sql(x: str, places: int) -> str:
    if places >= 0:
        scale = float(10**places)
        return f"(round_even(({x}) * {scale}::DOUBLE, 0) / {scale}::DOUBLE)"
    scale = float(10 ** (-places))
    return f"(round_even(({x}) / {scale}::DOUBLE, 0) * {scale}::DOUBLE)"


def int_cell_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END"


COUNTS = ["fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
          "plus_minus"]
RATE_STATS = ["poss", "fga", "fg3a", "trb", "ast", "stl", "blk", "pts", "fp"]

PLAYER_ALIAS_CTE = f"""pa AS (
  SELECT {player_key_sql('alias')} AS ak, min({player_key_sql('canonical')}) AS ck
  FROM name_aliases WHERE kind = 'player' GROUP BY 1
)"""

TEAM_ALIAS_CTE = """ta AS (
  SELECT lower(alias) AS ak, min(lower(canonical)) AS ck FROM name_aliases WHERE kind = 'team' GROUP BY 1
)"""

POS_CTE = """pm AS (SELECT alias, min(canonical) AS canonical FROM position_aliases GROUP BY alias)"""

ROSTER_CTE = f"""roster AS (
  SELECT player, team, pos FROM (
    SELECT coalesce(pa.ck, r.k) AS player, lower(r.team) AS team, pm.canonical AS pos,
           row_number() OVER (PARTITION BY coalesce(pa.ck, r.k) ORDER BY r.listed_at DESC, lower(r.team) DESC) AS rn
    FROM (SELECT *, {player_key_sql('player')} AS k FROM rosters) r
    LEFT JOIN pa ON r.k = pa.ak LEFT JOIN pm ON r.pos = pm.alias
  ) WHERE rn = 1
)"""

_cells = ",\n    ".join(f"{int_cell_sql(c)} AS {c}_n" for c in COUNTS if c != "plus_minus")
_bad = " OR ".join(f"{c}_n IS NULL" for c in COUNTS)

CHECKED_CTE = f"""checked AS (
  SELECT *, CASE WHEN player = 'Reserves' THEN 'header'
                 WHEN NOT regexp_full_match(clock, '[0-9]+:[0-9]{{2}}') THEN 'did_not_play'
                 WHEN {_bad} THEN 'bad_cell' END AS reason
  FROM (SELECT game_id, game_date, team, opp, row_no, player, clock, fetched_at,
    {_cells},
    CASE WHEN plus_minus IS NULL OR trim(plus_minus) = '' THEN 0 ELSE {int_cell_sql('plus_minus')} END AS plus_minus_n
    FROM box_lines)
),
ranked AS (
  SELECT c.*, coalesce(pa.ck, c.k) AS player_key, lower(c.team) AS team_key,
         row_number() OVER (PARTITION BY c.game_id, lower(c.team), coalesce(pa.ck, c.k)
                            ORDER BY c.fetched_at DESC, c.row_no) AS rk
  FROM (SELECT *, {player_key_sql('player')} AS k FROM checked WHERE reason IS NULL) c
  LEFT JOIN pa ON c.k = pa.ak
)"""

_fp = "(pts + 0.5 * fg3 + 1.25 * trb + 1.5 * ast + 2 * stl + 2 * blk - 0.5 * tov)"
_nover = "((pts > 9)::INT + (trb > 9)::INT + (ast > 9)::INT)"
_bonus = f"(CASE WHEN {_nover} >= 2 THEN 1.5 ELSE 0 END + CASE WHEN {_nover} >= 3 THEN 3 ELSE 0 END)"


def _pct(m: str, a: str) -> str:
    return round_even_sql(f"coalesce(CASE WHEN {a} <> 0 THEN {m}::DOUBLE / {a}::DOUBLE END, 0.0)", 3)


_mp = round_even_sql("TRY_CAST(split_part(clock, ':', 1) AS DOUBLE) + TRY_CAST(split_part(clock, ':', 2) AS DOUBLE) / 60.0", 1)

PLAYER_GAMES_CTE = f"""{PLAYER_ALIAS_CTE},
{POS_CTE},
{ROSTER_CTE},
{CHECKED_CTE},
kept AS (
  SELECT game_id, game_date, player_key AS player, team_key AS team, lower(opp) AS opp,
         {", ".join(f"{c}_n AS {c}" for c in COUNTS)}, {_mp} AS mp
  FROM ranked WHERE rk = 1
),
withteam AS (
  SELECT *, (fga + 0.44 * fta + tov) AS u,
         sum(mp::DECIMAL(12,1)) OVER (PARTITION BY game_id, team)::DOUBLE AS team_mp,
         sum(fga + 0.44 * fta + tov) OVER (PARTITION BY game_id, team)::DOUBLE AS team_u
  FROM kept
),
player_games AS (
  SELECT w.game_id, w.game_date, w.player, w.team, w.opp, roster.pos,
         {", ".join(f"w.{c}" for c in COUNTS)}, w.mp,
         {_pct('w.fg', 'w.fga')} AS fg_pct, {_pct('w.fg3', 'w.fg3a')} AS fg3_pct, {_pct('w.ft', 'w.fta')} AS ft_pct,
         CASE WHEN w.mp <> 0 AND w.team_u * w.mp * 5.0 <> 0
              THEN {round_even_sql('(w.u::DOUBLE * w.team_mp) / (w.team_u * w.mp * 5.0)', 3)} END AS usg,
         ({_fp.replace('pts', 'w.pts').replace('fg3', 'w.fg3').replace('trb', 'w.trb').replace('ast', 'w.ast').replace('stl', 'w.stl').replace('blk', 'w.blk').replace('tov', 'w.tov')}
          + {_bonus.replace('pts', 'w.pts').replace('trb', 'w.trb').replace('ast', 'w.ast')})::DOUBLE AS fp,
         CASE WHEN w.mp <> 0 THEN ({_fp.replace('pts', 'w.pts').replace('fg3', 'w.fg3').replace('trb', 'w.trb').replace('ast', 'w.ast').replace('stl', 'w.stl').replace('blk', 'w.blk').replace('tov', 'w.tov')}
          + {_bonus.replace('pts', 'w.pts').replace('trb', 'w.trb').replace('ast', 'w.ast')})::DOUBLE / w.mp END AS fppm
  FROM withteam w LEFT JOIN roster ON w.player = roster.player
)"""

_sum_counts = ", ".join(f"sum({c})::BIGINT AS {c}" for c in COUNTS)

TEAM_CTE = f"""{PLAYER_GAMES_CTE},
off_sums AS (
  SELECT team, game_date, opp, {_sum_counts}, sum(mp::DECIMAL(14,1))::DOUBLE AS mp
  FROM player_games GROUP BY game_id, team, game_date, opp
),
team_offense AS (
  SELECT team, game_date, opp, {", ".join(COUNTS)}, mp,
         ((fga - orb + tov) + 0.4 * fta)::DOUBLE AS poss,
         coalesce(CASE WHEN fga <> 0 THEN fg::DOUBLE / fga END, 0.0) AS fg_pct,
         coalesce(CASE WHEN fg3a <> 0 THEN fg3::DOUBLE / fg3a END, 0.0) AS fg3_pct,
         coalesce(CASE WHEN fta <> 0 THEN ft::DOUBLE / fta END, 0.0) AS ft_pct,
         {_fp}::DOUBLE AS fp
  FROM off_sums
),
team_defense AS (
  SELECT opp AS team, game_date, team AS opp, {", ".join(COUNTS)}, mp, poss, fg_pct, fg3_pct, ft_pct, fp
  FROM team_offense
)"""

_file = "regexp_extract(source_file, '[^/]*$')"
_label = f"split_part({_file}, '_', 1)"
_first_year = "TRY_CAST(substr(split_part(source_file, '/', 2), 1, 4) AS INTEGER)"
_month = f"month(try_strptime('2000' || substr({_label}, 1, 3), '%Y%b'))"
_sal_date = (f"try_strptime((CASE WHEN {_month} >= 8 THEN {_first_year} ELSE {_first_year} + 1 END)::VARCHAR"
             f" || '-' || {_label}, '%Y-%b%d')::DATE")
_money = "CASE WHEN regexp_full_match(trim(translate(salary, '$,', '')), '[0-9]+') THEN TRY_CAST(trim(translate(salary, '$,', '')) AS INTEGER) END"

SALARIES_CTE = f"""{PLAYER_ALIAS_CTE},
{POS_CTE},
{ROSTER_CTE},
sal_rows AS (
  SELECT site, {_sal_date} AS game_date, {player_key_sql('player')} AS k, lower(team) AS team_raw, {_money} AS salary
  FROM salary_files
),
sal_keyed AS (
  SELECT s.site, s.game_date, coalesce(pa.ck, s.k) AS player, s.team_raw, s.salary,
         row_number() OVER (PARTITION BY s.site, s.game_date, coalesce(pa.ck, s.k)
                            ORDER BY s.salary, s.team_raw IS NULL, s.team_raw) AS rn
  FROM sal_rows s LEFT JOIN pa ON s.k = pa.ak
  WHERE s.salary IS NOT NULL AND s.game_date IS NOT NULL
),
salaries AS (
  SELECT s.site, s.game_date, s.player, coalesce(s.team_raw, roster.team) AS team, s.salary
  FROM sal_keyed s LEFT JOIN roster ON s.player = roster.player WHERE s.rn = 1
),
dk AS (SELECT * FROM salaries WHERE site = 'dk')"""

SLATE_DATE_CTE = """slate AS (
  SELECT max(d.game_date) AS d FROM (SELECT DISTINCT game_date FROM dk) d
  JOIN (SELECT DISTINCT game_date FROM minutes_feeds) m ON d.game_date = m.game_date
  JOIN (SELECT DISTINCT game_date FROM line_snapshots) l ON d.game_date = l.game_date
),
season AS (
  SELECT d, make_date(CASE WHEN month(d) >= 8 THEN year(d) ELSE year(d) - 1 END, 8, 1) AS start FROM slate
)"""

LINES_CTE = f"""{TEAM_ALIAS_CTE},
snap_keyed AS (
  SELECT s.*, coalesce(t1.ck, {team_key_sql('s.team')}) AS team_key, coalesce(t2.ck, {team_key_sql('s.opponent')}) AS opp_key
  FROM line_snapshots s
  LEFT JOIN ta t1 ON {team_key_sql('s.team')} = t1.ak
  LEFT JOIN ta t2 ON {team_key_sql('s.opponent')} = t2.ak
),
game_lines AS (
  SELECT game_date, team_key AS team, opp_key AS opp, line AS spread, moneyline::INTEGER AS moneyline,
         overunder AS game_total, projected AS team_total
  FROM (SELECT *, row_number() OVER (PARTITION BY game_date, team_key
                                     ORDER BY fetched_at DESC, opp_key DESC, line DESC, moneyline DESC,
                                              overunder DESC, projected DESC) AS rn
        FROM snap_keyed) WHERE rn = 1
)"""

FEEDS_CTE = f"""{PLAYER_ALIAS_CTE},
feed_latest AS (
  SELECT source, game_date, player, minutes, projected_fp FROM (
    SELECT f.source, f.game_date, coalesce(pa.ck, f.k) AS player, f.minutes, f.projected_fp,
           row_number() OVER (PARTITION BY f.source, f.game_date, coalesce(pa.ck, f.k)
                              ORDER BY f.fetched_at DESC, f.minutes DESC, f.projected_fp DESC) AS rn
    FROM (SELECT *, {player_key_sql('player')} AS k FROM minutes_feeds) f LEFT JOIN pa ON f.k = pa.ak
  ) WHERE rn = 1
)"""


# -- statements ----------------------------------------------------------------

PLAYER_GAMES_SQL = f"WITH {PLAYER_GAMES_CTE}\nSELECT * FROM player_games"
TEAM_OFFENSE_SQL = f"WITH {TEAM_CTE}\nSELECT * FROM team_offense"
TEAM_DEFENSE_SQL = f"WITH {TEAM_CTE}\nSELECT * FROM team_defense"

REPLAY_NIGHT_SQL = f"""WITH {PLAYER_GAMES_CTE}
SELECT game_id, game_date, player, team, opp, mp, fp, usg FROM player_games
WHERE game_date = (SELECT max(game_date) FROM box_lines)"""

BOX_LINE_REJECTS_SQL = f"""WITH {PLAYER_ALIAS_CTE},
{CHECKED_CTE}
SELECT game_id, team, row_no, player, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT game_id, team, row_no, player, 'superseded' FROM ranked WHERE rk > 1"""

LATE_BOX_LINES_SQL = """SELECT game_id, team, game_date, first_fetched_at,
       date_diff('day', game_date, first_fetched_at::DATE)::INTEGER AS lag_days, n_rows
FROM (SELECT game_id, team, min(game_date) AS game_date, min(fetched_at) AS first_fetched_at, count(*) AS n_rows
      FROM box_lines WHERE player <> 'Reserves' GROUP BY game_id, team)
WHERE first_fetched_at > (game_date + INTERVAL 2 DAY)"""

PLAYER_NAME_KEYS_SQL = f"""WITH {PLAYER_ALIAS_CTE},
raw AS (
  SELECT DISTINCT player AS raw_name FROM (
    SELECT player FROM box_lines WHERE player <> 'Reserves'
    UNION ALL SELECT player FROM salary_files UNION ALL SELECT player FROM minutes_feeds
    UNION ALL SELECT player FROM vendor_sheets UNION ALL SELECT player FROM rosters
    UNION ALL SELECT player FROM player_clusters) WHERE player IS NOT NULL
)
SELECT raw_name, coalesce(pa.ck, {player_key_sql('raw_name')}) AS player_key
FROM raw LEFT JOIN pa ON {player_key_sql('raw_name')} = pa.ak"""

TEAM_CODE_KEYS_SQL = f"""WITH {TEAM_ALIAS_CTE},
raw AS (
  SELECT DISTINCT t AS raw_team FROM (
    SELECT team AS t FROM box_lines UNION ALL SELECT opp FROM box_lines UNION ALL SELECT team FROM salary_files
    UNION ALL SELECT team FROM line_snapshots UNION ALL SELECT opponent FROM line_snapshots
    UNION ALL SELECT team FROM vendor_sheets UNION ALL SELECT opponent FROM vendor_sheets
    UNION ALL SELECT team FROM rosters) WHERE t IS NOT NULL
)
SELECT raw_team, coalesce(ta.ck, {team_key_sql('raw_team')}) AS team_key
FROM raw LEFT JOIN ta ON {team_key_sql('raw_team')} = ta.ak"""

ROSTER_POSITIONS_SQL = f"WITH {PLAYER_ALIAS_CTE},\n{POS_CTE},\n{ROSTER_CTE}\nSELECT player, team, pos FROM roster"

SALARY_HISTORY_SQL = f"WITH {SALARIES_CTE}\nSELECT site, game_date, player, team, salary FROM salaries"

SALARY_TIERS_SQL = f"""WITH {SALARIES_CTE}
SELECT game_date, player, salary, r::INTEGER AS rounded,
       CASE WHEN r <= 5000 THEN 'Low' WHEN r >= 9000 THEN 'High' ELSE 'Mid' END AS tier
FROM (SELECT *, {round_even_sql('salary', -3)} AS r FROM dk)"""

SALARY_CHANGE_SQL = f"""WITH {SALARIES_CTE},
{SLATE_DATE_CTE},
agg AS (
  SELECT player, max(CASE WHEN game_date = (SELECT d FROM slate) THEN salary END) AS salary,
         avg(CASE WHEN game_date < (SELECT d FROM slate) THEN salary::DOUBLE END) AS past_avg
  FROM dk WHERE game_date <= (SELECT d FROM slate) GROUP BY player
)
SELECT player, salary, {round_even_sql('past_avg', -2)} AS past_mean,
       salary::DOUBLE - {round_even_sql('past_avg', -2)} AS salary_change
FROM agg WHERE salary > 3000"""

PRICED_GAMES_CTE = f"""{PLAYER_GAMES_CTE.replace(f'{PLAYER_ALIAS_CTE},', '', 1).replace(f'{POS_CTE},', '', 1).replace(f'{ROSTER_CTE},', '', 1)}"""

_SAL_AND_GAMES = f"""{SALARIES_CTE},
{PRICED_GAMES_CTE},
priced AS (
  SELECT g.game_id, g.game_date, g.player, g.team, g.opp, g.pos, g.mp, g.fp, d.salary,
         CASE WHEN d.salary <> 0 THEN g.fp / (d.salary::DOUBLE / 1000.0) END AS value
  FROM player_games g JOIN dk d ON g.player = d.player AND g.game_date = d.game_date
)"""

PRICED_PLAYER_GAMES_SQL = f"WITH {_SAL_AND_GAMES}\nSELECT * FROM priced"

LATEST_GAME_LINES_SQL = f"WITH {LINES_CTE}\nSELECT * FROM game_lines"

MATCHUPS_SQL = f"""WITH {LINES_CTE},
both_dirs AS (
  SELECT game_date, team, opp, 1 AS prio FROM game_lines
  UNION ALL SELECT game_date, opp, team, 0 FROM game_lines
)
SELECT game_date, team, opp FROM (
  SELECT *, row_number() OVER (PARTITION BY game_date, team ORDER BY prio, opp) AS rn
  FROM both_dirs WHERE team IS NOT NULL AND opp IS NOT NULL) WHERE rn = 1"""

MINUTES_CONSENSUS_SQL = f"""WITH {FEEDS_CTE},
per_date AS (
  SELECT game_date, max((source = 'dc')::INT) AS has_dc, max((source = 'nf')::INT) AS has_nf,
         max((source = 'sl')::INT) AS has_sl
  FROM feed_latest GROUP BY game_date
),
plan AS (
  SELECT game_date, 'dc' AS target, 'nf' AS donor FROM per_date WHERE has_dc = 0
  UNION ALL SELECT game_date, 'nf', 'dc' FROM per_date WHERE has_nf = 0
  UNION ALL SELECT game_date, 'sl', CASE WHEN has_dc = 1 THEN 'dc' ELSE 'nf' END FROM per_date
    WHERE has_sl = 0 AND (has_dc = 1 OR has_nf = 1)
),
filled AS (
  SELECT source, game_date, player, minutes FROM feed_latest
  UNION ALL
  SELECT p.target, f.game_date, f.player, f.minutes FROM feed_latest f
  JOIN plan p ON f.game_date = p.game_date AND f.source = p.donor
),
wide AS (
  SELECT game_date, player,
         coalesce(max(CASE WHEN source = 'dc' THEN minutes END), 0.0) AS dc,
         coalesce(max(CASE WHEN source = 'nf' THEN minutes END), 0.0) AS nf,
         coalesce(max(CASE WHEN source = 'sl' THEN minutes END), 0.0) AS sl
  FROM filled GROUP BY game_date, player
)
SELECT game_date, player, dc, nf, sl, (dc + nf + sl) / 3.0::DOUBLE AS mp, least(dc, nf, sl) AS mp_low FROM wide"""

FEED_DISAGREEMENT_SQL = f"""WITH {FEEDS_CTE},
pair AS (
  SELECT game_date, player, max(CASE WHEN source = 'dc' THEN minutes END) AS a_minutes,
         max(CASE WHEN source = 'nf' THEN minutes END) AS b_minutes
  FROM feed_latest WHERE minutes IS NOT NULL AND source IN ('dc', 'nf') GROUP BY game_date, player
)
SELECT game_date, player, a_minutes, b_minutes, {round_even_sql('(a_minutes + b_minutes) / 2.0::DOUBLE', 0)} AS mean_minutes,
       abs(a_minutes - b_minutes) AS gap,
       row_number() OVER (PARTITION BY game_date ORDER BY abs(a_minutes - b_minutes) DESC, player)::INTEGER AS rank
FROM pair WHERE a_minutes IS NOT NULL AND b_minutes IS NOT NULL"""

VENDOR_PROJECTIONS_SQL = f"""WITH {PLAYER_ALIAS_CTE},
{TEAM_ALIAS_CTE},
{POS_CTE},
v AS (
  SELECT s.game_date, coalesce(pa.ck, {player_key_sql('s.player')}) AS player,
         coalesce(t1.ck, {team_key_sql('s.team')}) AS team, coalesce(t2.ck, {team_key_sql('s.opponent')}) AS opp,
         pm.canonical AS pos, s.salary::INTEGER AS salary, s.ceiling, s.floor, s.fp
  FROM vendor_sheets s
  LEFT JOIN pa ON {player_key_sql('s.player')} = pa.ak
  LEFT JOIN ta t1 ON {team_key_sql('s.team')} = t1.ak
  LEFT JOIN ta t2 ON {team_key_sql('s.opponent')} = t2.ak
  LEFT JOIN pm ON s.position = pm.alias
)
SELECT *, row_number() OVER (PARTITION BY game_date ORDER BY fp DESC NULLS LAST, player)::INTEGER AS rank FROM v"""

VENDOR_VALUE_SQL = f"""WITH {SALARIES_CTE},
feed_latest AS (
  SELECT source, game_date, player, minutes, projected_fp FROM (
    SELECT f.source, f.game_date, coalesce(pa.ck, f.k) AS player, f.minutes, f.projected_fp,
           row_number() OVER (PARTITION BY f.source, f.game_date, coalesce(pa.ck, f.k)
                              ORDER BY f.fetched_at DESC, f.minutes DESC, f.projected_fp DESC) AS rn
    FROM (SELECT *, {player_key_sql('player')} AS k FROM minutes_feeds) f LEFT JOIN pa ON f.k = pa.ak
  ) WHERE rn = 1
)
SELECT f.game_date, f.player, f.projected_fp AS vendor_fp, d.salary AS dk_salary,
       CASE WHEN d.salary <> 0 THEN f.projected_fp / (d.salary::DOUBLE / 1000.0) END AS vendor_value
FROM feed_latest f JOIN dk d ON f.game_date = d.game_date AND f.player = d.player
WHERE f.source = 'dc' AND f.projected_fp IS NOT NULL"""

_HIST_TEAMS = f"""{SALARIES_CTE},
{SLATE_DATE_CTE},
{TEAM_CTE.replace(f'{PLAYER_ALIAS_CTE},', '', 1).replace(f'{POS_CTE},', '', 1).replace(f'{ROSTER_CTE},', '', 1)},
off_hist AS (SELECT * FROM team_offense WHERE game_date >= (SELECT start FROM season) AND game_date < (SELECT d FROM slate)),
def_hist AS (SELECT * FROM team_defense WHERE game_date >= (SELECT start FROM season) AND game_date < (SELECT d FROM slate)),
games_hist AS (SELECT * FROM player_games WHERE game_date >= (SELECT start FROM season) AND game_date < (SELECT d FROM slate)),
rates AS (
  SELECT team, {", ".join(f"CASE WHEN mp_sum / 5.0 <> 0 THEN s_{c} / (mp_sum / 5.0::DOUBLE) * 48.0 END AS {c}" for c in RATE_STATS)}
  FROM (SELECT team, sum(mp::DECIMAL(20,1))::DOUBLE AS mp_sum, {", ".join(f"sum({c})::DOUBLE AS s_{c}" for c in RATE_STATS)}
        FROM off_hist GROUP BY team)
),
allowances AS (
  SELECT d.team, {", ".join(f"avg(CASE WHEN d.mp / 5.0 <> 0 THEN d.{c}::DOUBLE / (d.mp / 5.0::DOUBLE) * 48.0 END - r.{c}) AS {c}" for c in RATE_STATS)}
  FROM def_hist d JOIN rates r ON d.opp = r.team GROUP BY d.team
)"""

OFFENSE_PER48_SQL = f"WITH {_HIST_TEAMS}\nSELECT * FROM rates"
DEFENSE_ALLOWANCES_SQL = f"WITH {_HIST_TEAMS}\nSELECT * FROM allowances"

DEFENSE_VS_POSITION_SQL = f"""WITH {_HIST_TEAMS},
by_pos AS (SELECT opp, pos, sum(fp) AS fp, sum(mp::DECIMAL(20,1)) AS mp FROM games_hist GROUP BY opp, pos),
league AS (
  SELECT max(CASE WHEN pos = 'g' AND lmp <> 0 THEN lfp / lmp::DOUBLE END) AS l_g,
         max(CASE WHEN pos = 'wing' AND lmp <> 0 THEN lfp / lmp::DOUBLE END) AS l_wing,
         max(CASE WHEN pos = 'big' AND lmp <> 0 THEN lfp / lmp::DOUBLE END) AS l_big,
         CASE WHEN sum(lmp) <> 0 THEN sum(lfp) / sum(lmp)::DOUBLE END AS l_all
  FROM (SELECT pos, sum(fp) AS lfp, sum(mp) AS lmp FROM by_pos GROUP BY pos)
),
wide AS (
  SELECT opp, sum(fp) AS fp_all, sum(mp) AS mp_all,
         sum(CASE WHEN pos = 'g' THEN fp END) AS fp_g, sum(CASE WHEN pos = 'g' THEN mp END) AS mp_g,
         sum(CASE WHEN pos = 'wing' THEN fp END) AS fp_wing, sum(CASE WHEN pos = 'wing' THEN mp END) AS mp_wing,
         sum(CASE WHEN pos = 'big' THEN fp END) AS fp_big, sum(CASE WHEN pos = 'big' THEN mp END) AS mp_big
  FROM by_pos GROUP BY opp
)
SELECT opp,
  {", ".join(f"CASE WHEN l.l_{p} <> 0 THEN (CASE WHEN w.mp_{p} > 0 THEN w.fp_{p} / w.mp_{p}::DOUBLE END - l.l_{p}) / l.l_{p} END AS {'overall' if p == 'all' else p}" for p in ['all', 'g', 'wing', 'big'])}
FROM wide w, league l"""

_SLATE_TEAMS = "slate_teams AS (SELECT DISTINCT team FROM dk WHERE game_date = (SELECT d FROM slate) AND team IS NOT NULL)"

VALUE_BY_POSITION_SQL = f"""WITH {_HIST_TEAMS},
priced AS (
  SELECT g.*, d.salary FROM games_hist g JOIN dk d ON g.player = d.player AND g.game_date = d.game_date
),
{_SLATE_TEAMS},
cells AS (
  SELECT opp, pos, avg(CASE WHEN {round_even_sql('salary', -3)} <> 0 THEN fp / ({round_even_sql('salary', -3)} / 1000.0::DOUBLE) END) AS avg_value
  FROM priced WHERE mp > 20 AND pos IS NOT NULL GROUP BY opp, pos
)
SELECT t.team AS opp, p.pos, c.avg_value
FROM slate_teams t CROSS JOIN (VALUES ('g'), ('wing'), ('big')) p(pos)
LEFT JOIN cells c ON c.opp = t.team AND c.pos = p.pos"""

VALUE_BY_CLUSTER_SQL = f"""WITH {_HIST_TEAMS},
clusters AS (
  SELECT coalesce(pa.ck, c.k) AS player, min(c.cluster) AS cluster
  FROM (SELECT *, {player_key_sql('player')} AS k FROM player_clusters) c LEFT JOIN pa ON c.k = pa.ak
  GROUP BY 1
),
priced AS (
  SELECT g.*, d.salary FROM games_hist g JOIN dk d ON g.player = d.player AND g.game_date = d.game_date
),
{_SLATE_TEAMS},
cells AS (
  SELECT p.opp, CASE WHEN {round_even_sql('p.salary', -3)} <= 5000 THEN 'Low'
                     WHEN {round_even_sql('p.salary', -3)} >= 9000 THEN 'High' ELSE 'Mid' END AS tier,
         c.cluster, avg(CASE WHEN p.salary <> 0 THEN p.fp / (p.salary::DOUBLE / 1000.0) END) AS avg_value
  FROM priced p JOIN clusters c ON p.player = c.player WHERE p.mp > 20 GROUP BY 1, 2, 3
)
SELECT t.team AS opp, l.tier, k.cluster::INTEGER AS cluster, coalesce(c.avg_value, 0.0) AS avg_value
FROM slate_teams t CROSS JOIN (VALUES ('Low'), ('Mid'), ('High')) l(tier) CROSS JOIN range(6) k(cluster)
LEFT JOIN cells c ON c.opp = t.team AND c.tier = l.tier AND c.cluster = k.cluster"""

TEAM_PROJECTION_RATIO_SQL = f"""WITH {_HIST_TEAMS},
{LINES_CTE},
both_dirs AS (
  SELECT game_date, team, opp, 1 AS prio FROM game_lines UNION ALL SELECT game_date, opp, team, 0 FROM game_lines
),
m AS (
  SELECT team, opp FROM (SELECT *, row_number() OVER (PARTITION BY game_date, team ORDER BY prio, opp) AS rn
                         FROM both_dirs WHERE team IS NOT NULL AND opp IS NOT NULL)
  WHERE rn = 1 AND game_date = (SELECT d FROM slate)
),
own AS (SELECT team, 240.0 * CASE WHEN sum(mp::DECIMAL(20,1)) <> 0 THEN sum(fp) / sum(mp::DECIMAL(20,1))::DOUBLE END AS r FROM off_hist GROUP BY team),
allowed AS (SELECT team, 240.0 * CASE WHEN sum(mp::DECIMAL(20,1)) <> 0 THEN sum(fp) / sum(mp::DECIMAL(20,1))::DOUBLE END AS r FROM def_hist GROUP BY team),
lg AS (SELECT 240.0 * CASE WHEN sum(mp::DECIMAL(20,1)) <> 0 THEN sum(fp) / sum(mp::DECIMAL(20,1))::DOUBLE END AS r FROM off_hist)
SELECT m.team, m.opp, own.r * (1.0 + CASE WHEN lg.r <> 0 THEN (allowed.r - lg.r) / lg.r END) AS team_fp
FROM m LEFT JOIN own ON m.team = own.team LEFT JOIN allowed ON m.opp = allowed.team, lg"""

SEASON_USAGE_SQL = f"WITH {_HIST_TEAMS}\nSELECT player, avg(usg) AS usg, count(usg) AS games FROM games_hist GROUP BY player"

_FIRST_N = """first_n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player ORDER BY game_date, game_id) AS rn FROM games_hist)
  WHERE rn <= 10
)"""

FORM_FPPM_SQL = f"""WITH {_HIST_TEAMS},
{_FIRST_N}
SELECT player, CASE WHEN sum(mp::DECIMAL(20,1)) <> 0 THEN sum(fp) / sum(mp::DECIMAL(20,1))::DOUBLE END AS fppm,
       count(*)::INTEGER AS games
FROM first_n GROUP BY player"""

FORM_USAGE_SQL = f"""WITH {_HIST_TEAMS},
{_FIRST_N}
SELECT player, avg(usg) AS usg, count(*)::INTEGER AS games FROM first_n GROUP BY player"""

_moments = ", ".join(f"avg({s}) AS {s}_mean, stddev_pop({s}) AS {s}_sd" for s in ["pts", "trb", "ast", "stl", "blk", "tov", "fg3"])
STAT_MOMENTS_SQL = f"""WITH {_HIST_TEAMS}
SELECT player, count(*) AS games, {_moments}
FROM games_hist WHERE mp >= 20 GROUP BY player HAVING count(*) >= 5"""

TEAM_GAMES_WITH_LINES_SQL = f"""WITH {TEAM_CTE},
{LINES_CTE}
SELECT o.team, o.game_date, o.opp, o.fp, l.team_total, l.game_total
FROM team_offense o JOIN game_lines l ON o.team = l.team AND o.game_date = l.game_date"""

TRAINING_SET_SQL = f"""WITH {_HIST_TEAMS},
{LINES_CTE},
su AS (SELECT player, avg(usg) AS usg FROM games_hist GROUP BY player),
{_FIRST_N},
ff AS (SELECT player, CASE WHEN sum(mp::DECIMAL(20,1)) <> 0 THEN sum(fp) / sum(mp::DECIMAL(20,1))::DOUBLE END AS fppm
       FROM first_n GROUP BY player)
SELECT g.game_id, g.player, g.team, g.game_date, g.fp, g.mp, su.usg, ff.fppm, l.team_total, a.fp AS opp_fp_allowance
FROM games_hist g JOIN game_lines l ON g.team = l.team AND g.game_date = l.game_date
LEFT JOIN allowances a ON g.opp = a.team
LEFT JOIN su ON g.player = su.player LEFT JOIN ff ON g.player = ff.player
WHERE g.mp > 5"""

RAW_PAGE_INVENTORY_SQL = """WITH per_url AS (
  SELECT source, game_date, url, count(*) AS n, max(fetched_at) AS last, arg_max(length(body), fetched_at) AS chars
  FROM raw_pages GROUP BY source, game_date, url
)
SELECT source, game_date, count(*) AS n_pages, sum(n)::BIGINT AS n_rows, count(*) FILTER (WHERE n > 1) AS n_refetched,
       max(last) AS last_fetched_at, sum(chars)::BIGINT AS total_chars
FROM per_url GROUP BY source, game_date"""


# Every raw line is either the source of a player game or a reject.
FACT_STORE_SQL = f"""WITH games AS ({PLAYER_GAMES_SQL}), lines AS (SELECT game_date, count(*) AS n FROM box_lines GROUP BY 1),
used AS (SELECT game_date, count(*) AS n FROM games GROUP BY 1)
SELECT 'player_games' AS table_name, game_date, count(*) AS n_rows, sum(fp) AS fp FROM games GROUP BY 2
UNION ALL SELECT 'team_offense', game_date, count(*), sum(fp) FROM ({TEAM_OFFENSE_SQL}) GROUP BY 2
UNION ALL SELECT 'team_defense', game_date, count(*), sum(fp) FROM ({TEAM_DEFENSE_SQL}) GROUP BY 2
UNION ALL SELECT 'rejects', game_date, lines.n - coalesce(used.n, 0), NULL FROM lines LEFT JOIN used USING (game_date)
WHERE lines.n > coalesce(used.n, 0)"""


def all_statements() -> dict[str, str]:
    """Job name -> SQL statement of its result, for every job with one."""
    return {
        "ingest_player_games": PLAYER_GAMES_SQL,
        "ingest_team_offense": TEAM_OFFENSE_SQL,
        "ingest_team_defense": TEAM_DEFENSE_SQL,
        "replay_game_date_slice": REPLAY_NIGHT_SQL,
        "player_name_keys": PLAYER_NAME_KEYS_SQL,
        "team_code_keys": TEAM_CODE_KEYS_SQL,
        "roster_positions": ROSTER_POSITIONS_SQL,
        "fact_store": FACT_STORE_SQL,
        "box_line_rejects": BOX_LINE_REJECTS_SQL,
        "late_box_lines": LATE_BOX_LINES_SQL,
        "raw_page_inventory": RAW_PAGE_INVENTORY_SQL,
        "salary_history": SALARY_HISTORY_SQL,
        "salary_tiers": SALARY_TIERS_SQL,
        "salary_change": SALARY_CHANGE_SQL,
        "priced_player_games": PRICED_PLAYER_GAMES_SQL,
        "latest_game_lines": LATEST_GAME_LINES_SQL,
        "matchups": MATCHUPS_SQL,
        "minutes_consensus": MINUTES_CONSENSUS_SQL,
        "feed_disagreement": FEED_DISAGREEMENT_SQL,
        "vendor_projections": VENDOR_PROJECTIONS_SQL,
        "vendor_value": VENDOR_VALUE_SQL,
        "offense_per48": OFFENSE_PER48_SQL,
        "defense_allowances": DEFENSE_ALLOWANCES_SQL,
        "defense_vs_position": DEFENSE_VS_POSITION_SQL,
        "value_by_position": VALUE_BY_POSITION_SQL,
        "value_by_cluster": VALUE_BY_CLUSTER_SQL,
        "team_projection_ratio": TEAM_PROJECTION_RATIO_SQL,
        "season_usage": SEASON_USAGE_SQL,
        "form_fppm": FORM_FPPM_SQL,
        "form_usage": FORM_USAGE_SQL,
        "stat_moments": STAT_MOMENTS_SQL,
        "team_games_with_lines": TEAM_GAMES_WITH_LINES_SQL,
        "training_set": TRAINING_SET_SQL,
    }
