"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement runs over the landed feeds registered as views under their
table names and must return the same rows as the Spark query of the same
name. They are test oracles only; the jobs never run them.
"""

# Bronze standings: one row per table entry of every standings document.
BRONZE_STANDINGS_SQL = """
SELECT e.position AS position, e.team.id AS id, e.team.name AS name, e.team.shortName AS shortName,
       e.team.tla AS tla, e.team.crest AS crest, e.playedGames AS playedGames, e.won AS won,
       e.draw AS draw, e.lost AS lost, e.points AS points, e.goalsFor AS goalsFor,
       e.goalsAgainst AS goalsAgainst, e.goalDifference AS goalDifference, fetch_id, fetched_at
FROM (SELECT fetch_id, fetched_at, unnest(st."table") AS e
      FROM (SELECT fetch_id, fetched_at, unnest(standings) AS st FROM standings))
"""

# Bronze players: one row per squad listing with its club.
BRONZE_PLAYERS_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.position AS position,
       p.dateOfBirth AS date_of_birth, p.nationality AS nationality, club_id, club_name,
       fetch_id, fetched_at
FROM (SELECT fetch_id, fetched_at, t.id AS club_id, t.name AS club_name, unnest(t.squad) AS p
      FROM (SELECT fetch_id, fetched_at, unnest(teams) AS t FROM player_details))
"""

# Silver standings: club id and eight renamed measures of every table entry.
SILVER_STANDINGS_SQL = """
SELECT e.team.id AS club_id, e.playedGames AS total_games_played, e.won AS won, e.draw AS draw,
       e.lost AS lost, e.goalsFor AS total_goals_scored, e.goalsAgainst AS total_goals_conceded,
       e.goalDifference AS goal_difference, e.points AS points
FROM (SELECT unnest(st."table") AS e FROM (SELECT unnest(standings) AS st FROM standings))
"""

# Broken arithmetic in table entries, each document once.
STANDINGS_ARITHMETIC_SQL = """
WITH docs AS (SELECT DISTINCT ON (fetch_id) * FROM standings),
entries AS (
  SELECT fetch_id, st.type AS table_type, st."group" AS group_name, unnest(st."table") AS e
  FROM (SELECT fetch_id, unnest(standings) AS st FROM docs)),
rules AS (
  SELECT fetch_id, table_type, group_name, e.team.id AS team_id, e.position AS position,
         'games' AS rule, e.playedGames AS delivered, e.won + e.draw + e.lost AS expected FROM entries
  UNION ALL
  SELECT fetch_id, table_type, group_name, e.team.id, e.position, 'points', e.points,
         3 * e.won + e.draw FROM entries
  UNION ALL
  SELECT fetch_id, table_type, group_name, e.team.id, e.position, 'goal_difference',
         e.goalDifference, e.goalsFor - e.goalsAgainst FROM entries)
SELECT * FROM rules WHERE delivered <> expected
"""

# Players listed more than once in one document.
REPEATED_SQUAD_LISTINGS_SQL = """
WITH docs AS (SELECT DISTINCT ON (fetch_id) * FROM player_details),
rows AS (
  SELECT fetch_id, competition_id, t.id AS club_id, unnest(t.squad) AS p
  FROM (SELECT fetch_id, competition.id AS competition_id, unnest(teams) AS t FROM docs))
SELECT fetch_id, p.id AS player_id, any_value(competition_id) AS competition_id,
       count(*) AS listings, count(DISTINCT club_id) AS clubs
FROM rows WHERE p.id IS NOT NULL
GROUP BY fetch_id, p.id HAVING count(*) >= 2
"""

ORACLE_SQL = {
    "bronze_standings": BRONZE_STANDINGS_SQL,
    "bronze_players": BRONZE_PLAYERS_SQL,
    "silver_standings": SILVER_STANDINGS_SQL,
    "standings_arithmetic_check": STANDINGS_ARITHMETIC_SQL,
    "repeated_squad_listings": REPEATED_SQUAD_LISTINGS_SQL,
}

# -- shared fragments ----------------------------------------------------------

# Text normalization (spaces-only trim, then lower-case) and loose date parsing.
_NORM = "lower(trim({x}, ' '))"
_DATE = ("CASE WHEN regexp_full_match(trim({x}, ' '), '[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}})?)?') "
         "THEN try_cast(CASE length(trim({x}, ' ')) WHEN 4 THEN trim({x}, ' ') || '-01-01' "
         "WHEN 7 THEN trim({x}, ' ') || '-01' ELSE trim({x}, ' ') END AS DATE) END")
# Season end, the default load instant of standalone silver jobs.
_AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
_LABEL = "'football-data.org'"


def _norm(x: str) -> str:
    return _NORM.format(x=x)


def _date(x: str) -> str:
    return _DATE.format(x=x)


_CLEAN_PLAYERS = f"""
bp AS ({BRONZE_PLAYERS_SQL}),
cp AS (SELECT player_id, club_id, {_norm('player_name')} AS player_name,
              replace({_norm('position')}, '-', ' ') AS position,
              {_date('date_of_birth')} AS date_of_birth, {_norm('nationality')} AS player_nationality,
              fetch_id, fetched_at FROM bp),
hp AS (SELECT *, sha256(concat_ws('||', player_id, club_id, player_name, position,
                                  CAST(date_of_birth AS VARCHAR), player_nationality)) AS record_hash FROM cp)
"""

_HISTORY = f"""
WITH {_CLEAN_PLAYERS},
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, fetch_id
                              ORDER BY club_id ASC NULLS LAST, record_hash) AS rn
                      FROM hp WHERE player_id IS NOT NULL) WHERE rn = 1),
fl AS (SELECT *, CASE WHEN lag(fetch_id) OVER w IS NULL OR lag(record_hash) OVER w <> record_hash
                      THEN 1 ELSE 0 END AS starts
       FROM st WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at, fetch_id)),
vn AS (SELECT *, sum(starts) OVER (PARTITION BY player_id ORDER BY fetched_at, fetch_id
                                   ROWS UNBOUNDED PRECEDING) AS version_no FROM fl),
vs AS (SELECT player_id, CAST(version_no AS INTEGER) AS version_no,
              first(club_id ORDER BY fetched_at, fetch_id) AS club_id,
              first(player_name ORDER BY fetched_at, fetch_id) AS player_name,
              first(position ORDER BY fetched_at, fetch_id) AS position,
              first(date_of_birth ORDER BY fetched_at, fetch_id) AS date_of_birth,
              first(player_nationality ORDER BY fetched_at, fetch_id) AS player_nationality,
              first(record_hash ORDER BY fetched_at, fetch_id) AS record_hash,
              min(fetched_at) AS valid_from, count(*) AS documents
       FROM vn GROUP BY player_id, version_no),
hist AS (SELECT player_id, version_no, club_id, player_name, position, date_of_birth, player_nationality,
                record_hash, valid_from, lead(valid_from) OVER w AS valid_to,
                lead(valid_from) OVER w IS NULL AS is_current, documents
         FROM vs WINDOW w AS (PARTITION BY player_id ORDER BY version_no))
"""

PLAYER_HISTORY_SQL = _HISTORY + "SELECT * FROM hist"

DIM_PLAYERS_AS_OF_SQL = _HISTORY + """
SELECT player_id, version_no, club_id, player_name, position, date_of_birth, player_nationality, valid_from
FROM hist WHERE valid_from <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-03-01 00:00:00+00')
"""

PLAYER_TRANSFERS_SQL = _HISTORY + """
SELECT player_id, from_club, to_club, seen_at, version_no FROM (
  SELECT player_id, lag(club_id) OVER (PARTITION BY player_id ORDER BY version_no) AS from_club,
         club_id AS to_club, valid_from AS seen_at, version_no FROM hist)
WHERE from_club IS NOT NULL AND to_club IS NOT NULL AND from_club <> to_club
"""

PLAYER_CLUB_DAYS_SQL = _HISTORY + """
, sp AS (SELECT *, CASE WHEN lag(version_no) OVER w IS NULL OR lag(club_id) OVER w IS DISTINCT FROM club_id
                        THEN 1 ELSE 0 END AS starts,
                (epoch_us(coalesce(valid_to, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(valid_from))
                  / 86400e6 AS days
         FROM hist WINDOW w AS (PARTITION BY player_id ORDER BY version_no))
SELECT player_id, club_id, sum(starts) AS spells, sum(days) AS days
FROM sp WHERE club_id IS NOT NULL GROUP BY player_id, club_id
"""

RECORD_HASH_COLLISIONS_SQL = _HISTORY + """
SELECT record_hash, count(DISTINCT (player_id, club_id, player_name, position, date_of_birth,
                                    player_nationality)) AS states, count(*) AS versions
FROM hist GROUP BY record_hash HAVING states >= 2
"""

SILVER_PLAYERS_SQL = f"""
WITH {_CLEAN_PLAYERS},
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, fetch_id DESC,
                                   club_id ASC NULLS LAST, record_hash) AS rn FROM hp)
SELECT player_id, club_id, player_name, position, date_of_birth, player_nationality,
       {_AS_OF} AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
       {_AS_OF} AS ingestion_ts, {_LABEL} AS source, record_hash
FROM r WHERE rn = 1
"""

BRONZE_MANAGERS_SQL = """
SELECT t.coach.id AS manager_id, t.id AS club_id, t.coach.name AS manager_name,
       t.coach.dateOfBirth AS date_of_birth, t.coach.nationality AS nationality,
       t.coach.contract.start AS contract_start_date, t.coach.contract."until" AS contract_end_date,
       fetch_id, fetched_at
FROM (SELECT fetch_id, fetched_at, unnest(teams) AS t FROM teams)
"""

SILVER_MANAGERS_SQL = f"""
WITH bm AS ({BRONZE_MANAGERS_SQL}),
cm AS (SELECT manager_id, club_id, {_norm('manager_name')} AS manager_name,
              {_date('date_of_birth')} AS date_of_birth, {_norm('nationality')} AS manager_nationality,
              {_date('contract_start_date')} AS contract_start_date,
              {_date('contract_end_date')} AS contract_end_date, fetch_id, fetched_at FROM bm),
hm AS (SELECT *, sha256(concat_ws('||', manager_id, manager_name, manager_nationality,
                                  CAST(date_of_birth AS VARCHAR), CAST(contract_start_date AS VARCHAR),
                                  CAST(contract_end_date AS VARCHAR), club_id)) AS record_hash FROM cm),
r AS (SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY fetched_at DESC, fetch_id DESC,
                                   club_id ASC NULLS LAST, record_hash) AS rn FROM hm)
SELECT manager_id, club_id, manager_name, date_of_birth, manager_nationality, contract_start_date,
       contract_end_date, {_AS_OF} AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
       {_AS_OF} AS ingestion_ts, {_LABEL} AS source, record_hash
FROM r WHERE rn = 1
"""

BRONZE_SCORERS_SQL = """
SELECT s.team.id AS club_id, s.team.name AS football_club, s.playedMatches AS playedMatches,
       s.goals AS goals, s.assists AS assists, s.penalties AS penalties, s.player.id AS player_id,
       s.player.name AS player_name, s.player.section AS section, fetch_id, fetched_at
FROM (SELECT fetch_id, fetched_at, unnest(scorers) AS s FROM scorers)
"""

SILVER_SCORERS_SQL = f"""
WITH b AS ({BRONZE_SCORERS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, fetch_id DESC,
                                   goals DESC NULLS LAST, club_id ASC NULLS LAST) AS rn FROM b)
SELECT player_id, club_id, playedMatches AS total_matches_played, goals, coalesce(assists, 0) AS assists,
       coalesce(penalties, 0) AS penalties, {_AS_OF} AS ingestion_ts
FROM r WHERE rn = 1
"""

BRONZE_SEASON_SQL = """
SELECT season.id AS season_id, competition.name AS season_name, filters.season AS season,
       season.startDate AS season_start_date, season.endDate AS season_end_date,
       season.currentMatchday AS current_matchday, season.winner AS winner, fetch_id, fetched_at
FROM teams
"""

BRONZE_TEAM_ROSTERS_SQL = """
WITH l AS (SELECT t, unnest(t.squad) AS p FROM (SELECT unnest(teams) AS t FROM teams))
SELECT t.id AS id, t.name AS name, t.shortName AS shortName, t.tla AS tla, t.crest AS crest,
       t.founded AS founded, t.venue AS venue, t.address AS address, t.website AS website,
       t.coach.name AS coach, t.coach.nationality AS nationality,
       coalesce(list_sort(list(p.name) FILTER (WHERE p.name IS NOT NULL)), []::VARCHAR[]) AS players
FROM l
GROUP BY t.id, t.name, t.shortName, t.tla, t.crest, t.founded, t.venue, t.address, t.website,
         t.coach.name, t.coach.nationality
"""

BRONZE_CLUBS_SQL = """
WITH l AS (SELECT fetched_at, t, unnest(t.runningCompetitions) AS c
           FROM (SELECT fetched_at, unnest(teams) AS t FROM club_info))
SELECT t.id AS id, t.name AS name, t.shortName AS shortName, t.tla AS TLA, t.crest AS crest,
       t.address AS address, t.website AS website, t.founded AS founded, t.clubColors AS clubColors,
       t.venue AS venue,
       coalesce(list_sort(list(DISTINCT c.name) FILTER (WHERE c.name IS NOT NULL)), []::VARCHAR[])
         AS runningCompetitions,
       max(fetched_at) AS last_fetched_at
FROM l
GROUP BY t.id, t.name, t.shortName, t.tla, t.crest, t.address, t.website, t.founded, t.clubColors, t.venue
"""

SILVER_CLUBS_SQL = f"""
WITH b AS ({BRONZE_CLUBS_SQL})
SELECT id AS club_id, {_norm('shortName')} AS football_club, trim(TLA, ' ') AS club_abbreviation,
       trim(crest, ' ') AS club_logo, {_norm('address')} AS club_address,
       trim(website, ' ') AS club_website, founded,
       regexp_replace({_norm('venue')}, '[''-]', '', 'g') AS venue, last_fetched_at,
       {_AS_OF} AS ingestion_ts, {_LABEL} AS data_source
FROM b
"""

_LATEST = """
{name}_docs AS (SELECT DISTINCT ON (fetch_id) * FROM {feed} WHERE competition.id IS NOT NULL),
{name}_latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY competition.id
                                        ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                                 FROM {name}_docs) WHERE rn = 1)
"""

LATEST_STANDINGS_SQL = "WITH " + _LATEST.format(name="s", feed="standings") + """,
tabs AS (SELECT competition.id AS competition_id, fetch_id, fetched_at, unnest(standings) AS st FROM s_latest),
ent AS (SELECT competition_id, fetch_id, fetched_at, st."group" AS group_name, unnest(st."table") AS e
        FROM tabs WHERE st.type = 'TOTAL')
SELECT competition_id, fetch_id, fetched_at, group_name, e.position AS position, e.team.id AS team_id,
       lower(trim(e.team.shortName, ' ')) AS short_name, e.playedGames AS played_games, e.won AS won,
       e.draw AS draw, e.lost AS lost, e.points AS points, e.goalsFor AS goals_for,
       e.goalsAgainst AS goals_against, e.goalDifference AS goal_difference
FROM ent
"""

TOP_SCORERS_LATEST_SQL = "WITH " + _LATEST.format(name="c", feed="scorers") + """,
ent AS (SELECT competition.id AS competition_id, unnest(scorers) AS s FROM c_latest),
rk AS (SELECT *, row_number() OVER (PARTITION BY competition_id ORDER BY s.goals DESC,
                  s.playedMatches ASC NULLS LAST, s.player.id ASC NULLS LAST) AS rank
       FROM ent WHERE s.goals IS NOT NULL)
SELECT competition_id, CAST(rank AS INTEGER) AS rank, s.player.id AS player_id,
       lower(trim(s.player.name, ' ')) AS player_name, s.team.id AS club_id, s.goals AS goals,
       coalesce(s.assists, 0) AS assists, s.playedMatches AS played_matches
FROM rk WHERE rank <= 10
"""

_ENTRIES = """
sd AS (SELECT DISTINCT ON (fetch_id) * FROM standings),
tb AS (SELECT competition.id AS competition_id, fetch_id, fetched_at, unnest(standings) AS st FROM sd),
en AS (SELECT competition_id, fetch_id, fetched_at, st.type AS table_type, st."group" AS group_name,
              unnest(st."table") AS e FROM tb)
"""

LEAGUE_POSITION_MOVEMENT_SQL = "WITH " + _ENTRIES + """,
x AS (SELECT competition_id, e.team.id AS team_id, fetch_id, fetched_at, e.position AS position FROM en
      WHERE table_type = 'TOTAL' AND group_name IS NULL AND e.team.id IS NOT NULL
       )
SELECT competition_id, team_id, fetch_id, fetched_at, position, lag(position) OVER w AS prev_position,
       lag(position) OVER w - position AS moved
FROM x WINDOW w AS (PARTITION BY competition_id, team_id ORDER BY fetched_at, fetch_id)
"""

STANDINGS_RANK_RECHECK_SQL = "WITH " + _ENTRIES + """,
r AS (SELECT fetch_id, group_name, e.team.id AS team_id, e.position AS position,
             row_number() OVER (PARTITION BY fetch_id, group_name ORDER BY e.points DESC NULLS LAST,
               e.goalsFor - e.goalsAgainst DESC NULLS LAST, e.goalsFor DESC NULLS LAST,
               e.team.id ASC NULLS LAST) AS computed_position
      FROM en WHERE table_type = 'TOTAL')
SELECT * FROM r WHERE position IS NULL OR position <> computed_position
"""

HOME_AWAY_CONSISTENCY_SQL = "WITH " + _ENTRIES + """,
x AS (SELECT fetch_id, table_type, e.team.id AS team_id, e FROM en
      WHERE group_name IS NULL AND e.team.id IS NOT NULL AND table_type IN ('TOTAL', 'HOME', 'AWAY'))
SELECT a.fetch_id, a.team_id, a.e.points AS points_total, h.e.points AS points_home,
       w.e.points AS points_away,
       (a.e.won = h.e.won + w.e.won) AND (a.e.draw = h.e.draw + w.e.draw)
       AND (a.e.lost = h.e.lost + w.e.lost) AND (a.e.goalsFor = h.e.goalsFor + w.e.goalsFor)
       AND (a.e.goalsAgainst = h.e.goalsAgainst + w.e.goalsAgainst)
       AND (a.e.points = h.e.points + w.e.points) AS consistent
FROM x a JOIN x h ON h.fetch_id = a.fetch_id AND h.team_id = a.team_id AND h.table_type = 'HOME'
         JOIN x w ON w.fetch_id = a.fetch_id AND w.team_id = a.team_id AND w.table_type = 'AWAY'
WHERE a.table_type = 'TOTAL'
"""

SEASON_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT ON (fetch_id) * FROM teams WHERE season.id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY season.id ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             row_number() OVER (PARTITION BY season.id ORDER BY season.winner IS NULL,
                                fetched_at DESC, fetch_id DESC) AS wn
      FROM d)
SELECT season.id AS season_id, max(CASE WHEN rn = 1 THEN competition.id END) AS competition_id,
       count(*) AS documents, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       max(season.currentMatchday) AS max_matchday,
       max(CASE WHEN wn = 1 THEN season.winner END) AS winner
FROM r GROUP BY season.id
"""

CLUB_COMPETITIONS_SQL = """
WITH l AS (SELECT fetch_id, fetched_at, unnest(teams) AS t FROM club_info),
k AS (SELECT t.id AS club_id, fetch_id, fetched_at, t.runningCompetitions AS rc FROM l WHERE t.id IS NOT NULL),
best AS (SELECT club_id, fetch_id FROM (SELECT club_id, fetch_id, row_number() OVER (PARTITION BY club_id
                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM k) WHERE rn = 1),
ids AS (SELECT club_id, c.id AS cid FROM (SELECT k.club_id, unnest(k.rc) AS c FROM k
        JOIN best ON best.club_id = k.club_id AND best.fetch_id = k.fetch_id))
SELECT b.club_id, count(DISTINCT i.cid) AS competitions,
       coalesce(list_sort(list(DISTINCT i.cid) FILTER (WHERE i.cid IS NOT NULL)), []::BIGINT[]) AS competition_ids
FROM best b LEFT JOIN ids i ON i.club_id = b.club_id GROUP BY b.club_id
"""

MANAGER_TENURES_SQL = """
WITH d AS (SELECT DISTINCT ON (fetch_id) * FROM teams),
l AS (SELECT fetch_id, fetched_at, unnest(teams) AS t, generate_subscripts(teams, 1) AS pos FROM d),
x AS (SELECT t.id AS club_id, fetched_at, fetch_id, pos, t.coach.id AS mid,
             lower(trim(t.coach.name, ' ')) AS mname FROM l WHERE t.id IS NOT NULL),
y AS (SELECT *, CASE WHEN lag(pos) OVER w IS NULL OR lag(mid) OVER w IS DISTINCT FROM mid THEN 1 ELSE 0 END AS st
      FROM x WINDOW w AS (PARTITION BY club_id ORDER BY fetched_at, fetch_id, pos)),
z AS (SELECT *, sum(st) OVER (PARTITION BY club_id ORDER BY fetched_at, fetch_id, pos
                              ROWS UNBOUNDED PRECEDING) AS run FROM y)
SELECT club_id, first(mid ORDER BY fetched_at, fetch_id, pos) AS manager_id,
       first(mname ORDER BY fetched_at, fetch_id, pos) AS manager_name, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS documents
FROM z GROUP BY club_id, run
"""

SQUAD_ROSTER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (fetch_id) * FROM player_details),
l AS (SELECT fetch_id, fetched_at, unnest(teams) AS t FROM d),
docs AS (SELECT DISTINCT t.id AS club_id, fetch_id, fetched_at FROM l WHERE t.id IS NOT NULL),
mem AS (SELECT DISTINCT club_id, fetch_id, p.id AS pid
        FROM (SELECT t.id AS club_id, fetch_id, unnest(t.squad) AS p FROM l WHERE t.id IS NOT NULL)
        WHERE p.id IS NOT NULL),
seq AS (SELECT *, lag(fetch_id) OVER (PARTITION BY club_id ORDER BY fetched_at, fetch_id) AS prev FROM docs),
added AS (SELECT s.club_id, s.fetch_id, count(*) AS n FROM seq s
          JOIN mem m ON m.club_id = s.club_id AND m.fetch_id = s.fetch_id
          WHERE s.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mem q WHERE q.club_id = s.club_id
                AND q.fetch_id = s.prev AND q.pid = m.pid)
          GROUP BY s.club_id, s.fetch_id),
removed AS (SELECT s.club_id, s.fetch_id, count(*) AS n FROM seq s
            JOIN mem m ON m.club_id = s.club_id AND m.fetch_id = s.prev
            WHERE NOT EXISTS (SELECT 1 FROM mem q WHERE q.club_id = s.club_id
                  AND q.fetch_id = s.fetch_id AND q.pid = m.pid)
            GROUP BY s.club_id, s.fetch_id)
SELECT s.club_id, s.fetch_id, s.fetched_at, coalesce(a.n, 0) AS added, coalesce(r.n, 0) AS removed
FROM seq s LEFT JOIN added a ON a.club_id = s.club_id AND a.fetch_id = s.fetch_id
LEFT JOIN removed r ON r.club_id = s.club_id AND r.fetch_id = s.fetch_id
WHERE s.prev IS NOT NULL AND (coalesce(a.n, 0) > 0 OR coalesce(r.n, 0) > 0)
"""

_DOCUMENTS = """
rows_all AS (
  SELECT 'standings' AS feed, fetch_id, fetched_at, received_at, competition.id AS competition_id FROM standings
  UNION ALL SELECT 'teams', fetch_id, fetched_at, received_at, competition.id FROM teams
  UNION ALL SELECT 'club_info', fetch_id, fetched_at, received_at, competition.id FROM club_info
  UNION ALL SELECT 'player_details', fetch_id, fetched_at, received_at, competition.id FROM player_details
  UNION ALL SELECT 'scorers', fetch_id, fetched_at, received_at, competition.id FROM scorers),
docs AS (SELECT DISTINCT feed, fetch_id, fetched_at, received_at, competition_id FROM rows_all)
"""

LATE_DOCUMENT_REPORT_SQL = "WITH " + _DOCUMENTS + """,
late AS (SELECT * FROM docs WHERE epoch_us(received_at) - epoch_us(fetched_at) > 86400000000)
SELECT l.feed, l.fetch_id, l.competition_id, l.fetched_at, l.received_at,
       (epoch_us(l.received_at) - epoch_us(l.fetched_at)) / 3600e6 AS delay_hours,
       (SELECT count(*) FROM docs d WHERE d.feed = l.feed AND d.competition_id = l.competition_id
          AND d.fetched_at > l.fetched_at AND d.received_at < l.received_at) AS overtaken
FROM late l
"""

POLL_COVERAGE_SQL = "WITH " + _DOCUMENTS + """,
kd AS (SELECT * FROM docs WHERE competition_id IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                       OR epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) > 300000000
                     THEN 1 ELSE 0 END AS s
      FROM kd WINDOW w AS (PARTITION BY competition_id ORDER BY fetched_at)),
p AS (SELECT *, sum(s) OVER (PARTITION BY competition_id ORDER BY fetched_at
                             ROWS UNBOUNDED PRECEDING) AS poll FROM o),
polls AS (SELECT competition_id, count(DISTINCT poll) AS polls FROM p GROUP BY competition_id),
feeds AS (SELECT unnest(['standings', 'teams', 'club_info', 'player_details', 'scorers']) AS feed),
cov AS (SELECT competition_id, feed, count(*) AS documents, count(DISTINCT poll) AS covered
        FROM p GROUP BY competition_id, feed)
SELECT polls.competition_id, feeds.feed, polls.polls, coalesce(cov.documents, 0) AS documents,
       polls.polls - coalesce(cov.covered, 0) AS missed
FROM polls CROSS JOIN feeds
LEFT JOIN cov ON cov.competition_id = polls.competition_id AND cov.feed = feeds.feed
"""

FEED_INGEST_VALIDATION_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, fetch_id, any_value(fetched_at) AS fetched_at,
       any_value(competition.id) AS competition_id, count(*) AS copies,
       CASE WHEN bool_or(competition IS NULL OR competition.id IS NULL) OR bool_or({arr} IS NULL)
            THEN 'quarantined' ELSE 'ok' END AS status,
       CASE WHEN bool_or(competition IS NULL OR competition.id IS NULL) THEN 'no_competition'
            WHEN bool_or({arr} IS NULL) THEN 'no_payload' END AS reason
FROM {feed} GROUP BY fetch_id""" for feed, arr in (
    ("standings", "standings"), ("teams", "teams"), ("club_info", "teams"),
    ("player_details", "teams"), ("scorers", "scorers")))

DOCUMENT_AUDIT_SAMPLE_SQL = """
WITH d AS (SELECT DISTINCT ON (fetch_id) * FROM player_details
           WHERE substr(sha256(CAST(fetch_id AS VARCHAR)), 1, 1) = '0')
SELECT p.id AS player_id, p.name AS player_name, p.position AS position, p.dateOfBirth AS date_of_birth,
       p.nationality AS nationality, club_id, club_name, fetch_id, fetched_at
FROM (SELECT fetch_id, fetched_at, t.id AS club_id, t.name AS club_name, unnest(t.squad) AS p
      FROM (SELECT fetch_id, fetched_at, unnest(teams) AS t FROM d))
"""

MALFORMED_DATES_SQL = f"""
WITH bp AS ({BRONZE_PLAYERS_SQL}), bm AS ({BRONZE_MANAGERS_SQL}),
v AS (SELECT 'player_birth' AS field, date_of_birth AS raw_value, player_id AS person FROM bp
      UNION ALL SELECT 'manager_birth', date_of_birth, manager_id FROM bm
      UNION ALL SELECT 'contract_start', contract_start_date, manager_id FROM bm
      UNION ALL SELECT 'contract_end', contract_end_date, manager_id FROM bm)
SELECT field, raw_value, count(*) AS rows, count(DISTINCT person) AS people
FROM v WHERE raw_value IS NOT NULL AND {_date('raw_value')} IS NULL
GROUP BY field, raw_value
"""

CLUB_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT e.team.id AS club_id, e.team.name AS name
    FROM (SELECT unnest(st."table") AS e FROM (SELECT unnest(standings) AS st FROM standings))
  UNION ALL SELECT s.team.id, s.team.name FROM (SELECT unnest(scorers) AS s FROM scorers)
  UNION ALL SELECT t.id, t.name FROM (SELECT unnest(teams) AS t FROM teams)
  UNION ALL SELECT t.id, t.name FROM (SELECT unnest(teams) AS t FROM club_info)
  UNION ALL SELECT t.id, t.name FROM (SELECT unnest(teams) AS t FROM player_details)),
k AS (SELECT DISTINCT club_id, name,
             regexp_replace(regexp_replace(lower(trim(name, ' ')), '\\s+fc$', ''), '[&-]', '', 'g') AS clean
      FROM n WHERE club_id IS NOT NULL AND name IS NOT NULL)
SELECT club_id, count(DISTINCT name) AS raw_variants, count(DISTINCT clean) AS clean_variants,
       list_sort(list(DISTINCT clean)) AS clean_names
FROM k GROUP BY club_id
"""

NATIONALITY_MIX_SQL = "WITH " + _LATEST.format(name="p", feed="player_details") + """,
l AS (SELECT competition_id, p.id AS pid, lower(trim(p.nationality, ' ')) AS nationality
      FROM (SELECT competition.id AS competition_id, unnest(t.squad) AS p
            FROM (SELECT competition, unnest(teams) AS t FROM p_latest)) WHERE p.id IS NOT NULL),
tot AS (SELECT competition_id, count(DISTINCT pid) AS n FROM l GROUP BY competition_id)
SELECT l.competition_id, nationality, count(DISTINCT pid) AS players, count(DISTINCT pid) / any_value(tot.n) AS share
FROM l JOIN tot ON tot.competition_id = l.competition_id GROUP BY l.competition_id, nationality
"""

ORACLE_SQL.update({
    "bronze_managers": BRONZE_MANAGERS_SQL,
    "bronze_scorers": BRONZE_SCORERS_SQL,
    "bronze_season": BRONZE_SEASON_SQL,
    "bronze_team_rosters": BRONZE_TEAM_ROSTERS_SQL,
    "bronze_clubs": BRONZE_CLUBS_SQL,
    "silver_clubs": SILVER_CLUBS_SQL,
    "silver_players": SILVER_PLAYERS_SQL,
    "silver_managers": SILVER_MANAGERS_SQL,
    "silver_scorers": SILVER_SCORERS_SQL,
    "player_history_by_fetch_time": PLAYER_HISTORY_SQL,
    "dim_players_as_of": DIM_PLAYERS_AS_OF_SQL,
    "player_transfers": PLAYER_TRANSFERS_SQL,
    "player_club_days": PLAYER_CLUB_DAYS_SQL,
    "record_hash_collisions": RECORD_HASH_COLLISIONS_SQL,
    "latest_standings": LATEST_STANDINGS_SQL,
    "top_scorers_latest": TOP_SCORERS_LATEST_SQL,
    "league_position_movement": LEAGUE_POSITION_MOVEMENT_SQL,
    "standings_rank_recheck": STANDINGS_RANK_RECHECK_SQL,
    "home_away_consistency": HOME_AWAY_CONSISTENCY_SQL,
    "season_progress": SEASON_PROGRESS_SQL,
    "club_competitions": CLUB_COMPETITIONS_SQL,
    "manager_tenures": MANAGER_TENURES_SQL,
    "squad_roster_changes": SQUAD_ROSTER_CHANGES_SQL,
    "late_document_report": LATE_DOCUMENT_REPORT_SQL,
    "poll_coverage": POLL_COVERAGE_SQL,
    "feed_ingest_validation": FEED_INGEST_VALIDATION_SQL,
    "document_audit_sample": DOCUMENT_AUDIT_SAMPLE_SQL,
    "malformed_dates": MALFORMED_DATES_SQL,
    "club_name_variants": CLUB_NAME_VARIANTS_SQL,
    "nationality_mix": NATIONALITY_MIX_SQL,
})

# -- gold layer: the two-load scenario -------------------------------------------

_T1 = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_T2 = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def _type2_two_loads(clean: str, key: str, tracked: list[str], columns: list[str], sk: str,
                     label: str, ints: list[str]) -> str:
    """Two Type 2 loads (T1 over rows fetched before T1, T2 over all rows), keys in key order."""
    differs = " OR ".join(f"v1.{c} IS DISTINCT FROM s2.{c}" for c in tracked)
    cols = ", ".join(f"CAST({c} AS INTEGER) AS {c}" if c in ints else c for c in columns)
    order = "ORDER BY fetched_at DESC, fetch_id DESC, club_id ASC NULLS LAST, record_hash"
    return f"""
WITH {clean},
s1 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} {order}) AS rn
                                   FROM src WHERE fetched_at < {_T1}) WHERE rn = 1),
s2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} {order}) AS rn
                                   FROM src) WHERE rn = 1),
v1 AS (SELECT row_number() OVER (ORDER BY {key} NULLS FIRST) AS {sk}, * FROM s1),
chg AS (SELECT v1.{key} FROM v1 JOIN s2 ON s2.{key} = v1.{key} WHERE {differs}),
opened AS (SELECT * FROM s2 WHERE {key} IS NULL
           OR {key} NOT IN (SELECT {key} FROM v1 WHERE {key} IS NOT NULL)
           OR {key} IN (SELECT {key} FROM chg)),
v2 AS (SELECT (SELECT count(*) FROM v1) + row_number() OVER (ORDER BY {key} NULLS FIRST) AS {sk}, *
       FROM opened),
first_load AS (SELECT v1.*, v1.{key} IN (SELECT {key} FROM chg) AS changed FROM v1)
SELECT {sk}, {cols}, {_T1} AS valid_from, CASE WHEN changed THEN {_T2} END AS valid_to,
       NOT coalesce(changed, false) AS is_current, CASE WHEN changed THEN {_T2} ELSE {_T1} END AS ingestion_ts,
       '{label}' AS source, record_hash
FROM first_load
UNION ALL
SELECT {sk}, {cols}, {_T2}, NULL, true, {_T2}, '{label}', record_hash FROM v2
"""


_PLAYER_SOURCE = _CLEAN_PLAYERS + ", src AS (SELECT * FROM hp)"
_MANAGER_SOURCE = f"""
bm AS ({BRONZE_MANAGERS_SQL}),
cm AS (SELECT manager_id, club_id, {_norm('manager_name')} AS manager_name,
              {_date('date_of_birth')} AS date_of_birth, {_norm('nationality')} AS manager_nationality,
              {_date('contract_start_date')} AS contract_start_date,
              {_date('contract_end_date')} AS contract_end_date, fetch_id, fetched_at FROM bm),
src AS (SELECT *, sha256(concat_ws('||', manager_id, manager_name, manager_nationality,
                                   CAST(date_of_birth AS VARCHAR), CAST(contract_start_date AS VARCHAR),
                                   CAST(contract_end_date AS VARCHAR), club_id)) AS record_hash FROM cm)
"""

GOLD_DIM_PLAYERS_SQL = _type2_two_loads(
    _PLAYER_SOURCE, "player_id",
    ["club_id", "player_name", "position", "date_of_birth", "player_nationality", "record_hash"],
    ["player_id", "club_id", "player_name", "position", "date_of_birth", "player_nationality"],
    "player_sk", "silver_players", ["player_id", "club_id"])

GOLD_DIM_MANAGERS_SQL = _type2_two_loads(
    _MANAGER_SOURCE, "manager_id",
    ["club_id", "manager_name", "date_of_birth", "manager_nationality", "contract_start_date",
     "contract_end_date", "record_hash"],
    ["manager_id", "club_id", "manager_name", "date_of_birth", "manager_nationality",
     "contract_start_date", "contract_end_date"],
    "manager_sk", "silver_managers", ["manager_id", "club_id"])

GOLD_FACT_SCORERS_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL}), sc AS ({SILVER_SCORERS_SQL})
SELECT dim.player_sk, sc.player_id, sc.club_id, sc.total_matches_played, sc.goals, sc.assists,
       sc.penalties, {_T2} AS updated_at
FROM sc JOIN dim ON dim.player_id = sc.player_id
"""

FACT_SCORERS_CURRENT_ONLY_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL}), sc AS ({SILVER_SCORERS_SQL})
SELECT dim.player_sk, sc.player_id, sc.club_id, dim.club_id AS dim_club_id, dim.player_name,
       sc.total_matches_played, sc.goals, sc.assists, sc.penalties, {_T2} AS updated_at
FROM sc JOIN dim ON dim.player_id = sc.player_id AND dim.is_current
"""

CURRENT_SQUADS_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL})
SELECT club_id, count(*) AS players, count(DISTINCT player_id) AS distinct_players,
       coalesce(list_sort(list(player_name) FILTER (WHERE player_name IS NOT NULL)), []::VARCHAR[]) AS names
FROM dim WHERE is_current AND club_id IS NOT NULL GROUP BY club_id
"""

CONTRACTS_EXPIRING_SQL = f"""
WITH dim AS ({GOLD_DIM_MANAGERS_SQL})
SELECT manager_id, club_id, manager_name, contract_end_date,
       CAST(contract_end_date - DATE '2025-07-01' AS INTEGER) AS days_left
FROM dim WHERE is_current AND contract_end_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
"""

STANDINGS_FACT_FANOUT_SQL = f"""
WITH pd AS ({GOLD_DIM_PLAYERS_SQL}), md AS ({GOLD_DIM_MANAGERS_SQL}), st AS ({SILVER_STANDINGS_SQL}),
s AS (SELECT club_id, count(*) AS n FROM st WHERE club_id IS NOT NULL GROUP BY club_id),
m AS (SELECT club_id, count(*) AS n FROM md WHERE club_id IS NOT NULL GROUP BY club_id),
p AS (SELECT club_id, count(*) AS n FROM pd WHERE club_id IS NOT NULL GROUP BY club_id)
SELECT s.club_id, s.n AS standings_rows, coalesce(m.n, 0) AS manager_versions,
       coalesce(p.n, 0) AS player_versions, s.n * coalesce(m.n, 0) * coalesce(p.n, 0) AS fact_rows
FROM s LEFT JOIN m ON m.club_id = s.club_id LEFT JOIN p ON p.club_id = s.club_id
"""

_CLUB_SOURCE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY last_fetched_at DESC NULLS LAST,
                               football_club ASC NULLS FIRST, venue ASC NULLS FIRST) AS rn
  FROM ({silver})) WHERE rn = 1
"""

GOLD_DIM_CLUBS_SQL = f"""
WITH c1 AS ({_CLUB_SOURCE.format(silver=SILVER_CLUBS_SQL.replace('FROM club_info', f'FROM club_info WHERE fetched_at < {_T1}'))}),
c2 AS ({_CLUB_SOURCE.format(silver=SILVER_CLUBS_SQL)}),
d1 AS (SELECT CAST(club_id AS VARCHAR) AS club_id, football_club, club_abbreviation, club_logo, club_address,
              club_website, CAST(founded AS INTEGER) AS founded, venue, data_source,
              {_T1} AS created_at, NULL::TIMESTAMPTZ AS updated_at FROM c1),
s2 AS (SELECT CAST(club_id AS VARCHAR) AS club_id, football_club, club_abbreviation, club_logo, club_address,
              club_website, CAST(founded AS INTEGER) AS founded, venue, data_source FROM c2)
SELECT d1.club_id, s2.football_club, s2.club_abbreviation, s2.club_logo, s2.club_address, s2.club_website,
       s2.founded, s2.venue, s2.data_source, d1.created_at, {_T2} AS updated_at
FROM d1 JOIN s2 ON s2.club_id = d1.club_id
UNION ALL
SELECT * FROM d1 WHERE club_id IS NULL OR club_id NOT IN (SELECT club_id FROM s2 WHERE club_id IS NOT NULL)
UNION ALL
SELECT s2.*, {_T2}, NULL FROM s2
WHERE club_id IS NULL OR club_id NOT IN (SELECT club_id FROM d1 WHERE club_id IS NOT NULL)
"""

ORACLE_SQL.update({
    "gold_dim_players": GOLD_DIM_PLAYERS_SQL,
    "gold_dim_managers": GOLD_DIM_MANAGERS_SQL,
    "gold_fact_scorers": GOLD_FACT_SCORERS_SQL,
    "fact_scorers_current_only": FACT_SCORERS_CURRENT_ONLY_SQL,
    "current_squads": CURRENT_SQUADS_SQL,
    "contracts_expiring": CONTRACTS_EXPIRING_SQL,
    "standings_fact_fanout": STANDINGS_FACT_FANOUT_SQL,
    "gold_dim_clubs": GOLD_DIM_CLUBS_SQL,
})

# -- more reports -----------------------------------------------------------------

SILVER_SEASON_SQL = f"SELECT *, {_AS_OF} AS ingestion_ts, {_LABEL} AS source FROM ({BRONZE_SEASON_SQL})"

_SEASON_SOURCE = """
SELECT CAST(season_id AS INTEGER) AS season_id, season_name, season, season_start_date, season_end_date,
       current_matchday, winner, 'football-data.org' AS source
FROM (SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM ({bronze})) WHERE rn = 1
"""

GOLD_DIM_SEASON_SQL = f"""
WITH c1 AS ({_SEASON_SOURCE.format(bronze=BRONZE_SEASON_SQL.replace('FROM teams', f'FROM teams WHERE fetched_at < {_T1}'))}),
s2 AS ({_SEASON_SOURCE.format(bronze=BRONZE_SEASON_SQL)}),
d1 AS (SELECT *, {_T1} AS created_at, NULL::TIMESTAMPTZ AS updated_at FROM c1)
SELECT d1.season_id, s2.season_name, s2.season, s2.season_start_date, s2.season_end_date,
       s2.current_matchday, s2.winner, s2.source, d1.created_at, {_T2} AS updated_at
FROM d1 JOIN s2 ON s2.season_id = d1.season_id
UNION ALL
SELECT * FROM d1 WHERE season_id IS NULL OR season_id NOT IN (SELECT season_id FROM s2 WHERE season_id IS NOT NULL)
UNION ALL
SELECT s2.*, {_T2}, NULL FROM s2
WHERE season_id IS NULL OR season_id NOT IN (SELECT season_id FROM d1 WHERE season_id IS NOT NULL)
"""

ORPHAN_SCORER_FACTS_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL}), sc AS ({SILVER_SCORERS_SQL})
SELECT player_id, club_id, goals, CASE WHEN player_id IS NULL THEN 'null_key' ELSE 'unknown_player' END AS reason
FROM sc WHERE player_id IS NULL OR player_id NOT IN (SELECT player_id FROM dim WHERE player_id IS NOT NULL)
"""

CLUBS_WITH_SEVERAL_CURRENT_MANAGERS_SQL = f"""
WITH dim AS ({GOLD_DIM_MANAGERS_SQL})
SELECT club_id, count(*) AS current_versions, list_sort(list(manager_id), 'ASC', 'NULLS LAST') AS manager_ids
FROM dim WHERE is_current AND club_id IS NOT NULL GROUP BY club_id HAVING count(*) >= 2
"""

SCD2_LOAD_SUMMARY_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL}),
f AS (SELECT player_id, min(valid_from) AS first_from FROM dim WHERE player_id IS NOT NULL GROUP BY player_id),
d AS (SELECT dim.*, f.first_from FROM dim LEFT JOIN f ON f.player_id = dim.player_id),
loads AS (SELECT 1 AS load_no, {_T1} AS t UNION ALL SELECT 2, {_T2})
SELECT load_no, t AS load_time,
       count(*) FILTER (WHERE valid_from = t AND (player_id IS NULL OR first_from = t)) AS opened_new,
       count(*) FILTER (WHERE valid_from = t AND NOT (player_id IS NULL OR first_from = t)) AS opened_changed,
       count(*) FILTER (WHERE valid_to = t) AS closed,
       count(*) FILTER (WHERE valid_from < t AND (valid_to IS NULL OR valid_to > t)) AS untouched
FROM loads, d GROUP BY load_no, t
"""

LATEST_STANDINGS_WITH_STAFF_SQL = f"""
WITH md AS ({GOLD_DIM_MANAGERS_SQL}), pd AS ({GOLD_DIM_PLAYERS_SQL}),
tb AS (SELECT competition.id AS competition_id, fetch_id, fetched_at, unnest(standings) AS st FROM standings),
en AS (SELECT competition_id, fetch_id, fetched_at, unnest(st."table") AS e FROM tb WHERE st.type = 'TOTAL'),
x AS (SELECT e.team.id AS club_id, competition_id, fetched_at, e.position AS position, e.points AS points,
             e.goalDifference AS goal_difference,
             row_number() OVER (PARTITION BY e.team.id ORDER BY fetched_at DESC, fetch_id DESC,
                                e.position ASC NULLS LAST) AS rn
      FROM en WHERE e.team.id IS NOT NULL),
cur AS (SELECT club_id, manager_sk, manager_name FROM md WHERE is_current AND club_id IS NOT NULL),
sq AS (SELECT club_id, count(*) AS n FROM pd WHERE is_current AND club_id IS NOT NULL GROUP BY club_id)
SELECT x.club_id, competition_id, fetched_at, position, points, goal_difference, cur.manager_sk,
       cur.manager_name, coalesce(sq.n, 0) AS current_players
FROM x LEFT JOIN cur ON cur.club_id = x.club_id LEFT JOIN sq ON sq.club_id = x.club_id
WHERE rn = 1
"""

SCORER_GOAL_SHARE_SQL = "WITH " + _LATEST.format(name="c", feed="scorers") + f""",
ent AS (SELECT competition.id AS competition_id, unnest(scorers) AS s FROM c_latest),
ls AS ({LATEST_STANDINGS_SQL}),
cg AS (SELECT competition_id, team_id, max(goals_for) AS club_goals FROM ls
       WHERE team_id IS NOT NULL GROUP BY competition_id, team_id)
SELECT e.competition_id, s.player.id AS player_id, s.team.id AS club_id, s.goals AS goals, cg.club_goals,
       CASE WHEN s.playedMatches <> 0 THEN s.goals / s.playedMatches END AS goals_per_match,
       CASE WHEN cg.club_goals <> 0 THEN s.goals / cg.club_goals END AS share
FROM ent e LEFT JOIN cg ON cg.competition_id = e.competition_id AND cg.team_id = e.s.team.id
WHERE s.player.id IS NOT NULL
"""

SQUAD_PROFILE_BY_CLUB_SQL = "WITH " + _LATEST.format(name="p", feed="player_details") + f""",
tl AS (SELECT competition.id AS competition_id, fetch_id, unnest(teams) AS t,
              generate_subscripts(teams, 1) AS tpos FROM p_latest),
li AS (SELECT competition_id, fetch_id, tpos, t.id AS club_id, unnest(t.squad) AS p,
              generate_subscripts(t.squad, 1) AS spos FROM tl WHERE t.id IS NOT NULL),
firsts AS (SELECT fetch_id, p.id AS pid, first(p.dateOfBirth ORDER BY tpos, spos) AS dob
           FROM li WHERE p.id IS NOT NULL GROUP BY fetch_id, p.id),
ages AS (SELECT fetch_id, pid, {_date('dob')} AS born FROM firsts),
pl AS (SELECT DISTINCT li.competition_id, li.club_id, li.fetch_id, li.p.id AS pid FROM li WHERE li.p.id IS NOT NULL),
agg AS (SELECT pl.competition_id, pl.club_id, count(*) AS players, count(ages.born) AS dated,
               avg(2024 - year(ages.born) - CASE WHEN month(ages.born) > 7 OR (month(ages.born) = 7
                   AND day(ages.born) > 1) THEN 1 ELSE 0 END) AS avg_age
        FROM pl LEFT JOIN ages ON ages.fetch_id = pl.fetch_id AND ages.pid = pl.pid
        GROUP BY pl.competition_id, pl.club_id),
clubs AS (SELECT competition_id, t.id AS club_id, sum(len(coalesce(t.squad, []))) AS listings
          FROM tl WHERE t.id IS NOT NULL GROUP BY competition_id, t.id)
SELECT clubs.competition_id, clubs.club_id, clubs.listings, coalesce(agg.players, 0) AS players,
       coalesce(agg.dated, 0) AS dated, agg.avg_age
FROM clubs LEFT JOIN agg ON agg.competition_id = clubs.competition_id AND agg.club_id = clubs.club_id
"""

NULL_BUSINESS_KEYS_SQL = f"""
SELECT 'league_standing' AS table_name, 'id' AS key_column, count(*) FILTER (WHERE id IS NULL) AS null_rows,
       count(*) AS total_rows FROM ({BRONZE_STANDINGS_SQL})
UNION ALL SELECT 'clubs_info', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM ({BRONZE_CLUBS_SQL})
UNION ALL SELECT 'players_details', 'player_id', count(*) FILTER (WHERE player_id IS NULL), count(*)
          FROM ({BRONZE_PLAYERS_SQL})
UNION ALL SELECT 'top_scorers', 'player_id', count(*) FILTER (WHERE player_id IS NULL), count(*)
          FROM ({BRONZE_SCORERS_SQL})
UNION ALL SELECT 'managers_info', 'manager_id', count(*) FILTER (WHERE manager_id IS NULL), count(*)
          FROM ({BRONZE_MANAGERS_SQL})
UNION ALL SELECT 'season_info', 'season_id', count(*) FILTER (WHERE season_id IS NULL), count(*)
          FROM ({BRONZE_SEASON_SQL})
"""

PLAYER_VERSION_HISTORY_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL}),
pid AS (SELECT min(player_id) AS p FROM (SELECT player_id FROM dim WHERE player_id IS NOT NULL
        GROUP BY player_id HAVING count(*) >= 2))
SELECT player_id, player_name, valid_from, valid_to, is_current FROM dim, pid
WHERE player_id = pid.p ORDER BY valid_from, player_sk
"""

GOLD_FACT_STANDINGS_SQL = f"""
WITH md AS ({GOLD_DIM_MANAGERS_SQL}), pd AS ({GOLD_DIM_PLAYERS_SQL}), st AS ({SILVER_STANDINGS_SQL})
SELECT md.manager_sk, pd.player_sk, st.*, {_T2} AS updated_at
FROM st JOIN md ON md.club_id = st.club_id JOIN pd ON pd.club_id = st.club_id
"""

DIM_PLAYERS_DIRECT_INSERT_SQL = f"""
WITH dim AS ({GOLD_DIM_PLAYERS_SQL})
SELECT (SELECT max(player_sk) FROM dim) + 1 AS player_sk, 445 AS player_id, 57 AS club_id,
       'Ardo Velm' AS player_name, 'midfielder' AS position, DATE '2000-12-30' AS date_of_birth,
       'germany' AS player_nationality, TIMESTAMPTZ '2025-12-27 18:19:49+00' AS valid_from,
       NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
       TIMESTAMPTZ '2025-12-27 18:19:49+00' AS ingestion_ts, 'manual' AS source,
       'sljkhshbs8979' AS record_hash
"""

ORACLE_SQL.update({
    "silver_season": SILVER_SEASON_SQL,
    "gold_dim_season": GOLD_DIM_SEASON_SQL,
    "orphan_scorer_facts": ORPHAN_SCORER_FACTS_SQL,
    "clubs_with_several_current_managers": CLUBS_WITH_SEVERAL_CURRENT_MANAGERS_SQL,
    "scd2_load_summary": SCD2_LOAD_SUMMARY_SQL,
    "latest_standings_with_staff": LATEST_STANDINGS_WITH_STAFF_SQL,
    "scorer_goal_share": SCORER_GOAL_SHARE_SQL,
    "squad_profile_by_club": SQUAD_PROFILE_BY_CLUB_SQL,
    "null_business_keys": NULL_BUSINESS_KEYS_SQL,
    "player_version_history": PLAYER_VERSION_HISTORY_SQL,
    "gold_fact_standings": GOLD_FACT_STANDINGS_SQL,
    "dim_players_direct_insert": DIM_PLAYERS_DIRECT_INSERT_SQL,
})

# -- final results of the streaming jobs ---------------------------------------------

STREAM_BRONZE_PLAYERS_SQL = BRONZE_PLAYERS_SQL.replace(
    "FROM player_details", "FROM (SELECT DISTINCT ON (fetch_id) * FROM player_details)")

STREAM_LATE_DOCUMENT_ALERTS_SQL = "WITH " + _DOCUMENTS + """
SELECT feed, fetch_id, competition_id, fetched_at, received_at,
       (epoch_us(received_at) - epoch_us(fetched_at)) / 3600e6 AS delay_hours
FROM docs WHERE epoch_us(received_at) - epoch_us(fetched_at) > 86400000000
"""

STREAM_DAILY_POLL_COUNTS_SQL = "WITH " + _DOCUMENTS + """
SELECT feed, competition_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(DISTINCT fetch_id) AS documents, count(*) AS copies
FROM rows_all GROUP BY feed, competition_id, CAST(timezone('UTC', fetched_at) AS DATE)
"""

STREAM_LATEST_SCORER_TOTALS_SQL = """
WITH e AS (SELECT competition.id AS competition_id, fetched_at, fetch_id, unnest(scorers) AS s FROM scorers),
r AS (SELECT competition_id, s.player.id AS player_id, s.team.id AS club_id, s.goals AS goals,
             s.assists AS assists, s.penalties AS penalties, s.playedMatches AS played_matches, fetched_at,
             row_number() OVER (PARTITION BY competition_id, s.player.id ORDER BY fetched_at DESC,
               fetch_id DESC, s.team.id DESC NULLS LAST, s.goals DESC NULLS LAST, s.assists DESC NULLS LAST,
               s.penalties DESC NULLS LAST, s.playedMatches DESC NULLS LAST) AS rn
      FROM e WHERE competition_id IS NOT NULL AND s.player.id IS NOT NULL)
SELECT competition_id, player_id, club_id, goals, assists, penalties, played_matches, fetched_at
FROM r WHERE rn = 1
"""

ORACLE_SQL.update({
    "stream_bronze_players": STREAM_BRONZE_PLAYERS_SQL,
    "stream_late_document_alerts": STREAM_LATE_DOCUMENT_ALERTS_SQL,
    "stream_daily_poll_counts": STREAM_DAILY_POLL_COUNTS_SQL,
    "stream_latest_scorer_totals": STREAM_LATEST_SCORER_TOTALS_SQL,
    "stream_player_change_feed": PLAYER_HISTORY_SQL,
})

# -- full load row counts and manager lookups -------------------------------------------

WAREHOUSE_FULL_LOAD_SQL = f"""
WITH bs AS ({BRONZE_STANDINGS_SQL}), bt AS ({BRONZE_TEAM_ROSTERS_SQL}), bc AS ({BRONZE_CLUBS_SQL}),
bp AS ({BRONZE_PLAYERS_SQL}), bsc AS ({BRONZE_SCORERS_SQL}), bm AS ({BRONZE_MANAGERS_SQL}),
bse AS ({BRONZE_SEASON_SQL}), sp AS ({SILVER_PLAYERS_SQL}), sm AS ({SILVER_MANAGERS_SQL}),
ssc AS ({SILVER_SCORERS_SQL}),
mc AS (SELECT club_id, count(*) AS n FROM sm WHERE club_id IS NOT NULL GROUP BY club_id),
pc AS (SELECT club_id, count(*) AS n FROM sp WHERE club_id IS NOT NULL GROUP BY club_id)
SELECT 'bronze' AS layer, 'league_standing' AS table_name, (SELECT count(*) FROM bs) AS row_count
UNION ALL SELECT 'bronze', 'teams_info', (SELECT count(*) FROM bt)
UNION ALL SELECT 'bronze', 'clubs_info', (SELECT count(*) FROM bc)
UNION ALL SELECT 'bronze', 'players_details', (SELECT count(*) FROM bp)
UNION ALL SELECT 'bronze', 'top_scorers', (SELECT count(*) FROM bsc)
UNION ALL SELECT 'bronze', 'managers_info', (SELECT count(*) FROM bm)
UNION ALL SELECT 'bronze', 'season_info', (SELECT count(*) FROM bse)
UNION ALL SELECT 'silver', 'dim_football_clubs', (SELECT count(*) FROM bc)
UNION ALL SELECT 'silver', 'dim_players', (SELECT count(*) FROM sp)
UNION ALL SELECT 'silver', 'dim_managers', (SELECT count(*) FROM sm)
UNION ALL SELECT 'silver', 'dim_season', (SELECT count(*) FROM bse)
UNION ALL SELECT 'silver', 'fact_league_standing', (SELECT count(*) FROM bs)
UNION ALL SELECT 'silver', 'fact_top_scorers', (SELECT count(*) FROM ssc)
UNION ALL SELECT 'gold', 'dim_clubs', (SELECT count(DISTINCT coalesce(CAST(id AS VARCHAR), 'null')) FROM bc)
UNION ALL SELECT 'gold', 'dim_season', (SELECT count(DISTINCT coalesce(CAST(season_id AS VARCHAR), 'null')) FROM bse)
UNION ALL SELECT 'gold', 'dim_players', (SELECT count(*) FROM sp)
UNION ALL SELECT 'gold', 'dim_managers', (SELECT count(*) FROM sm)
UNION ALL SELECT 'gold', 'fact_top_scorers', (SELECT count(*) FROM ssc JOIN sp ON sp.player_id = ssc.player_id)
UNION ALL SELECT 'gold', 'fact_league_standing',
          (SELECT coalesce(sum(mc.n * pc.n), 0) FROM bs JOIN mc ON mc.club_id = bs.id JOIN pc ON pc.club_id = bs.id)
"""

MANAGER_POINT_LOOKUP_SQL = f"""
WITH dim AS ({GOLD_DIM_MANAGERS_SQL}),
mid AS (SELECT max(manager_id) AS m FROM dim),
nm AS (SELECT manager_name AS n FROM dim WHERE manager_id = (SELECT min(manager_id) FROM dim)
       ORDER BY valid_from DESC, manager_sk DESC LIMIT 1)
SELECT manager_id, club_id, manager_name, date_of_birth, manager_nationality, contract_start_date,
       contract_end_date, valid_from, valid_to, is_current, ingestion_ts
FROM dim WHERE manager_id = (SELECT m FROM mid) OR manager_name = (SELECT n FROM nm)
"""

ORACLE_SQL.update({
    "warehouse_full_load": WAREHOUSE_FULL_LOAD_SQL,
    "manager_point_lookup": MANAGER_POINT_LOOKUP_SQL,
})

MANAGER_HISTORY_SQL = f"""
WITH {_MANAGER_SOURCE},
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY manager_id, fetch_id
                              ORDER BY club_id ASC NULLS LAST, record_hash) AS rn
                      FROM src WHERE manager_id IS NOT NULL) WHERE rn = 1),
fl AS (SELECT *, CASE WHEN lag(fetch_id) OVER w IS NULL OR lag(record_hash) OVER w <> record_hash
                      THEN 1 ELSE 0 END AS starts
       FROM st WINDOW w AS (PARTITION BY manager_id ORDER BY fetched_at, fetch_id)),
vn AS (SELECT *, sum(starts) OVER (PARTITION BY manager_id ORDER BY fetched_at, fetch_id
                                   ROWS UNBOUNDED PRECEDING) AS version_no FROM fl),
vs AS (SELECT manager_id, CAST(version_no AS INTEGER) AS version_no,
              first(club_id ORDER BY fetched_at, fetch_id) AS club_id,
              first(manager_name ORDER BY fetched_at, fetch_id) AS manager_name,
              first(date_of_birth ORDER BY fetched_at, fetch_id) AS date_of_birth,
              first(manager_nationality ORDER BY fetched_at, fetch_id) AS manager_nationality,
              first(contract_start_date ORDER BY fetched_at, fetch_id) AS contract_start_date,
              first(contract_end_date ORDER BY fetched_at, fetch_id) AS contract_end_date,
              first(record_hash ORDER BY fetched_at, fetch_id) AS record_hash,
              min(fetched_at) AS valid_from, count(*) AS documents
       FROM vn GROUP BY manager_id, version_no)
SELECT manager_id, version_no, club_id, manager_name, date_of_birth, manager_nationality,
       contract_start_date, contract_end_date, record_hash, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, documents
FROM vs WINDOW w AS (PARTITION BY manager_id ORDER BY version_no)
"""

ORACLE_SQL["manager_history_by_fetch_time"] = MANAGER_HISTORY_SQL

CLUB_HISTORY_SQL = f"""
WITH l AS (SELECT fetch_id, fetched_at, unnest(teams) AS t FROM club_info),
c AS (SELECT t.id AS club_id, {_norm('t.shortName')} AS football_club, trim(t.tla, ' ') AS club_abbreviation,
             trim(t.crest, ' ') AS club_logo, {_norm('t.address')} AS club_address,
             trim(t.website, ' ') AS club_website, t.founded AS founded,
             regexp_replace({_norm('t.venue')}, '[''-]', '', 'g') AS venue, fetch_id, fetched_at FROM l),
h AS (SELECT *, sha256(concat_ws('||', football_club, club_abbreviation, club_logo, club_address,
                                 club_website, founded, venue)) AS record_hash FROM c),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY club_id, fetch_id ORDER BY record_hash) AS rn
                      FROM h WHERE club_id IS NOT NULL) WHERE rn = 1),
fl AS (SELECT *, CASE WHEN lag(fetch_id) OVER w IS NULL OR lag(record_hash) OVER w <> record_hash
                      THEN 1 ELSE 0 END AS starts
       FROM st WINDOW w AS (PARTITION BY club_id ORDER BY fetched_at, fetch_id)),
vn AS (SELECT *, sum(starts) OVER (PARTITION BY club_id ORDER BY fetched_at, fetch_id
                                   ROWS UNBOUNDED PRECEDING) AS version_no FROM fl),
vs AS (SELECT club_id, CAST(version_no AS INTEGER) AS version_no,
              first(football_club ORDER BY fetched_at, fetch_id) AS football_club,
              first(club_abbreviation ORDER BY fetched_at, fetch_id) AS club_abbreviation,
              first(club_logo ORDER BY fetched_at, fetch_id) AS club_logo,
              first(club_address ORDER BY fetched_at, fetch_id) AS club_address,
              first(club_website ORDER BY fetched_at, fetch_id) AS club_website,
              first(founded ORDER BY fetched_at, fetch_id) AS founded,
              first(venue ORDER BY fetched_at, fetch_id) AS venue,
              first(record_hash ORDER BY fetched_at, fetch_id) AS record_hash,
              min(fetched_at) AS valid_from, count(*) AS documents
       FROM vn GROUP BY club_id, version_no)
SELECT club_id, version_no, football_club, club_abbreviation, club_logo, club_address, club_website,
       founded, venue, record_hash, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, documents
FROM vs WINDOW w AS (PARTITION BY club_id ORDER BY version_no)
"""

ORACLE_SQL["club_history_by_fetch_time"] = CLUB_HISTORY_SQL

STANDINGS_SNAPSHOT_FACT_SQL = "WITH " + _ENTRIES + """,
e AS (SELECT * FROM (
        SELECT competition_id, fetch_id, fetched_at, group_name, e.team.id AS club_id, e.position AS position,
               e.playedGames AS played_games, e.points AS points, e.goalDifference AS goal_difference,
               row_number() OVER (PARTITION BY fetch_id, e.team.id ORDER BY e.position ASC NULLS LAST) AS rn
        FROM en WHERE table_type = 'TOTAL' AND e.team.id IS NOT NULL AND competition_id IS NOT NULL)
      WHERE rn = 1),
l AS (SELECT fetch_id, fetched_at, unnest(teams) AS t, generate_subscripts(teams, 1) AS pos FROM teams),
co AS (SELECT * FROM (
         SELECT t.id AS club_id, fetched_at, t.coach.id AS manager_id, lower(trim(t.coach.name, ' ')) AS manager_name,
                row_number() OVER (PARTITION BY t.id, fetched_at ORDER BY fetch_id DESC, pos) AS rn
         FROM l WHERE t.id IS NOT NULL)
       WHERE rn = 1)
SELECT e.competition_id, e.fetch_id, e.fetched_at, e.club_id, e.group_name, e.position, e.played_games,
       e.points, e.goal_difference, co.manager_id, co.manager_name, co.fetched_at AS coach_seen_at
FROM e ASOF LEFT JOIN co ON e.club_id = co.club_id AND e.fetched_at >= co.fetched_at
"""

ORACLE_SQL["standings_snapshot_fact"] = STANDINGS_SNAPSHOT_FACT_SQL

# Latest known value of each club attribute over three feeds.
ORACLE_SQL["club_master_record"] = """
WITH listed AS (
  SELECT 'standings' feed, fetched_at, fetch_id, e.team.id club_id, e.team.shortName sn, e.team.tla tla,
         NULL address, NULL website, NULL::BIGINT founded, NULL venue
  FROM (SELECT fetched_at, fetch_id, unnest(st.table) e FROM (SELECT fetched_at, fetch_id, unnest(standings) st FROM standings))
  UNION ALL
  SELECT 'teams', fetched_at, fetch_id, t.id, t.shortName, t.tla, t.address, t.website, t.founded, t.venue
  FROM (SELECT fetched_at, fetch_id, unnest(teams) t FROM teams)
  UNION ALL
  SELECT 'club_info', fetched_at, fetch_id, t.id, t.shortName, t.tla, t.address, t.website, t.founded, t.venue
  FROM (SELECT fetched_at, fetch_id, unnest(teams) t FROM club_info)),
long AS (
  SELECT feed, fetched_at, fetch_id, club_id, unnest([
    {'a': 'football_club', 'v': lower(trim(sn, ' '))}, {'a': 'club_abbreviation', 'v': trim(tla, ' ')},
    {'a': 'club_address', 'v': lower(trim(address, ' '))}, {'a': 'club_website', 'v': trim(website, ' ')},
    {'a': 'founded', 'v': founded::VARCHAR},
    {'a': 'venue', 'v': replace(replace(lower(trim(venue, ' ')), '-', ''), chr(39), '')}], recursive := true)
  FROM listed WHERE club_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY club_id, feed, a ORDER BY fetched_at DESC, fetch_id DESC, v) rf,
         row_number() OVER (PARTITION BY club_id, a ORDER BY fetched_at DESC, fetch_id DESC, v) ra
  FROM long WHERE v <> ''),
differ AS (SELECT club_id, a, count(DISTINCT v) > 1 d FROM ranked WHERE rf = 1 GROUP BY ALL),
seen AS (SELECT club_id, max(fetched_at) last_seen FROM listed WHERE club_id IS NOT NULL GROUP BY ALL)
SELECT s.club_id, max(v) FILTER (a = 'football_club'), max(v) FILTER (a = 'club_abbreviation'),
       max(v) FILTER (a = 'club_address'), max(v) FILTER (a = 'club_website'), max(v) FILTER (a = 'founded')::BIGINT,
       max(v) FILTER (a = 'venue'), any_value(last_seen),
       coalesce((SELECT sum(d::INT) FROM differ WHERE differ.club_id = s.club_id), 0)::INT
FROM seen s LEFT JOIN ranked r ON r.club_id = s.club_id AND ra = 1 GROUP BY s.club_id
"""

# What clubs gained between successive overall tables, by the coach of the time.
ORACLE_SQL["points_by_manager"] = """
WITH e AS (
  SELECT competition_id, fetch_id, fetched_at, e.team.id club_id,
         max({'g': e.playedGames, 'p': e.points, 'f': e.goalsFor, 'a': e.goalsAgainst}) m
  FROM (SELECT competition_id, fetch_id, fetched_at, unnest(st.table) e FROM (
          SELECT competition.id competition_id, fetch_id, fetched_at, unnest(standings) st FROM standings)
        WHERE st.type = 'TOTAL')
  WHERE e.team.id IS NOT NULL AND e.playedGames IS NOT NULL AND e.points IS NOT NULL
    AND e.goalsFor IS NOT NULL AND e.goalsAgainst IS NOT NULL
  GROUP BY ALL),
gain AS (
  SELECT competition_id, club_id, fetched_at + INTERVAL 300 SECOND until,
         m.g - coalesce(lag(m.g) OVER w, 0) g, m.p - coalesce(lag(m.p) OVER w, 0) p,
         m.f - coalesce(lag(m.f) OVER w, 0) f, m.a - coalesce(lag(m.a) OVER w, 0) a
  FROM e WINDOW w AS (PARTITION BY competition_id, club_id ORDER BY fetched_at, fetch_id)),
coach AS (
  SELECT t.id club_id, t.coach.id manager_id, fetched_at FROM (
    SELECT fetched_at, fetch_id, unnest(teams) t, generate_subscripts(teams, 1) pos FROM teams)
  WHERE t.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.id, fetched_at ORDER BY fetch_id DESC, pos) = 1)
SELECT competition_id, gain.club_id, manager_id, sum(g)::BIGINT, sum(p)::BIGINT, sum(f)::BIGINT, sum(a)::BIGINT,
       CASE WHEN sum(g) <> 0 THEN sum(p) / sum(g) END
FROM gain ASOF LEFT JOIN coach ON gain.club_id = coach.club_id AND gain.until >= coach.fetched_at
GROUP BY ALL
"""

# Final standing, people, transfers and best scorer of each club.
ORACLE_SQL["club_season_review"] = f"""
WITH last AS (
  SELECT competition.id competition_id, arg_max(fetch_id, (fetched_at, fetch_id)) fetch_id
  FROM standings WHERE competition.id IS NOT NULL GROUP BY ALL),
e AS (
  SELECT competition_id, kind, grp, e.team.id club_id, e.position pos, e.playedGames games, e.points pts, e.goalDifference gd
  FROM (SELECT competition_id, st.type kind, st."group" grp, unnest(st."table") e
        FROM (SELECT competition_id, unnest(standings) st FROM (
                SELECT DISTINCT ON (fetch_id) competition_id, standings FROM standings JOIN last USING (fetch_id)
                WHERE standings.competition.id = competition_id)))),
final AS (
  SELECT * FROM e WHERE kind = 'TOTAL' AND club_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY competition_id, club_id ORDER BY pos NULLS LAST, grp NULLS LAST) = 1),
home AS (SELECT competition_id, club_id, max(pts) pts FROM e WHERE kind = 'HOME' GROUP BY ALL),
coach AS (
  SELECT competition_id, t.id club_id, count(DISTINCT t.coach.id) n
  FROM (SELECT competition.id competition_id, unnest(teams) t FROM teams) GROUP BY ALL),
squad AS (
  SELECT competition_id, club_id, count(DISTINCT p.id) n FROM (
    SELECT competition_id, t.id club_id, unnest(t.squad) p
    FROM (SELECT competition.id competition_id, unnest(teams) t FROM player_details)) GROUP BY ALL),
moves AS ({ORACLE_SQL["player_transfers"]}),
totals AS (
  SELECT competition_id, s FROM (SELECT competition.id competition_id, fetched_at, fetch_id, unnest(scorers) s FROM scorers)
  WHERE competition_id IS NOT NULL AND s.player.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY competition_id, s.player.id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
top AS (
  SELECT competition_id, s.team.id club_id, s.player.id player_id, s.goals goals FROM totals WHERE s.goals IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY competition_id, s.team.id
                             ORDER BY s.goals DESC, s.playedMatches NULLS LAST, s.player.id) = 1)
SELECT f.competition_id, f.club_id, f.pos, f.games, f.pts, f.gd, home.pts, coalesce(coach.n, 0), coalesce(squad.n, 0),
       (SELECT count(*) FROM moves WHERE to_club = f.club_id), (SELECT count(*) FROM moves WHERE from_club = f.club_id),
       top.player_id, top.goals
FROM final f LEFT JOIN home USING (competition_id, club_id) LEFT JOIN coach USING (competition_id, club_id)
     LEFT JOIN squad USING (competition_id, club_id) LEFT JOIN top USING (competition_id, club_id)
"""

# Listings without a person's id, and the ids that the same club and name carry elsewhere.
ORACLE_SQL["missing_person_ids"] = r"""
WITH listed AS (
  SELECT 'player_details' feed, 'player' whom, fetch_id, t.id club_id, unnest(t.squad) p
  FROM (SELECT fetch_id, unnest(teams) t FROM (SELECT DISTINCT ON (fetch_id) * FROM player_details))),
people AS (
  SELECT feed, whom, fetch_id, club_id, p.id id, p.name name FROM listed WHERE p IS NOT NULL
  UNION ALL
  SELECT 'scorers', 'player', fetch_id, s.team.id, s.player.id, s.player.name
  FROM (SELECT fetch_id, unnest(scorers) s FROM (SELECT DISTINCT ON (fetch_id) * FROM scorers)) WHERE s IS NOT NULL
  UNION ALL
  SELECT 'teams', 'coach', fetch_id, t.id, t.coach.id, t.coach.name
  FROM (SELECT fetch_id, unnest(teams) t FROM (SELECT DISTINCT ON (fetch_id) * FROM teams)) WHERE t.coach IS NOT NULL),
clean AS (SELECT * EXCLUDE name, lower(trim(name, ' ' || chr(9))) person_name FROM people),
known AS (SELECT whom, club_id, person_name, count(DISTINCT id) n, max(id) id FROM clean
          WHERE id IS NOT NULL AND club_id IS NOT NULL AND person_name <> '' GROUP BY ALL),
missing AS (SELECT whom, feed, fetch_id, club_id, person_name, count(*) listings FROM clean WHERE id IS NULL GROUP BY ALL)
SELECT feed, fetch_id, m.club_id, m.person_name, listings, coalesce(n, 0), CASE WHEN n = 1 THEN id END
FROM missing m LEFT JOIN known k ON k.whom = m.whom AND k.club_id = m.club_id AND k.person_name = m.person_name
"""
