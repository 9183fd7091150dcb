"""Reference SQL for the reports, restating the whole multi-run warehouse set-based.

The daily job applies exports one run at a time. These statements compute
the same tables from all exports at once, in plain SQL over the seven source
tables (DuckDB dialect): a row's checks depend only on the row, "known at run
r" means "accepted in some run up to r", and a dimension's value is the one
from the latest accepting run. Tests run both and compare, which checks the
incremental job against a definition that shares none of its code.
"""

from __future__ import annotations

import datetime as _dt

from coursetrail.functions.text import FOLD_FROM, FOLD_TO, contains_pattern
from coursetrail.schemas import SOURCE_SCHEMAS


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def fold_sql(expr: str) -> str:
    """The name fold in SQL: per-character lower case, then Latin letters without accents."""
    return f"translate(lower(translate({expr}, 'Σİ', 'σi')), {_q(FOLD_FROM)}, {_q(FOLD_TO)})"


def matches_sql(expr: str, text: str) -> str:
    """``expr`` contains ``text``, ignoring case and accents, with LIKE wildcards."""
    return f"{fold_sql(expr)} LIKE {_q(contains_pattern(text))} ESCAPE '\\'"


def _ts(ts: _dt.datetime) -> str:
    return f"TIMESTAMP '{ts.strftime('%Y-%m-%d %H:%M:%S')}'"


def _epoch_sql(expr: str, tz: str) -> str:
    if tz == "UTC":
        return f"make_timestamp(({expr}) * 1000000)"
    return f"timezone({_q(tz)}, to_timestamp({expr}))"


SOURCE_TABLES = ("lms_user", "lms_course", "lms_context", "lms_role_assignments", "lms_user_lastaccess",
                 "lms_grade_items", "lms_grade_grades")


def warehouse_ctes(tz: str = "UTC", context_level: int | None = None, copies: int = 2,
                   as_of: _dt.datetime | None = None) -> str:
    """WITH-list defining the warehouse after every run (or after the run at ``as_of``).

    Defines: runs, users, courses, roles, user_course_history (without id),
    course_grade_history (without id), rejects, run_report, plus the per-run
    accepted sets they come from.
    """
    where = f"WHERE snapshot_at <= {_ts(as_of)}" if as_of is not None else ""
    src = ",\n".join(f"s_{t} AS (SELECT * FROM {t} {where})" for t in SOURCE_TABLES)
    level = f"AND ctx.contextlevel = {context_level}" if context_level is not None else ""
    int_out = "NOT ({c} BETWEEN -2147483648 AND 2147483647)"

    def out_int(*cols: str) -> str:
        return " OR ".join(f"coalesce({int_out.format(c=c)}, false)" for c in cols)

    return f"""WITH
{src},
runs AS (
  SELECT DISTINCT snapshot_at AS run_ts FROM (
    {' UNION ALL '.join(f'SELECT snapshot_at FROM s_{t}' for t in SOURCE_TABLES)}) x
  WHERE snapshot_at IS NOT NULL),
user_checked AS (
  SELECT snapshot_at AS run_ts, id, firstname, lastname, email, city,
    CASE WHEN id IS NULL OR firstname IS NULL OR lastname IS NULL OR email IS NULL OR city IS NULL THEN 'null'
         WHEN {out_int('id')} OR length(firstname) > 255 OR length(lastname) > 255
              OR length(email) > 255 OR length(city) > 255 THEN 'domain' END AS reason
  FROM s_lms_user WHERE deleted = 0),
user_ok AS (
  SELECT DISTINCT run_ts, CAST(id AS INTEGER) AS id, firstname, lastname, email, city
  FROM user_checked WHERE reason IS NULL),
user_seq AS (
  SELECT *, lag(run_ts) OVER w AS p_run,
         lag(firstname) OVER w AS p_firstname, lag(lastname) OVER w AS p_lastname,
         lag(email) OVER w AS p_email, lag(city) OVER w AS p_city
  FROM user_ok WINDOW w AS (PARTITION BY id ORDER BY run_ts)),
user_change AS (
  SELECT run_ts, id AS user_id, CASE WHEN p_run IS NULL THEN 'insert' ELSE 'update' END AS action
  FROM user_seq
  WHERE p_run IS NULL OR firstname IS DISTINCT FROM p_firstname OR lastname IS DISTINCT FROM p_lastname
     OR email IS DISTINCT FROM p_email OR city IS DISTINCT FROM p_city),
users AS (
  SELECT id, firstname, lastname, email, city FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_ts DESC) AS rn FROM user_ok) x WHERE rn = 1),
user_first AS (SELECT id, min(run_ts) AS first_run, max(run_ts) AS last_run FROM user_ok GROUP BY id),
course_checked AS (
  SELECT snapshot_at AS run_ts, *,
    CASE WHEN id IS NULL OR fullname IS NULL OR shortname IS NULL THEN 'null'
         WHEN {out_int('id', 'category')} OR coalesce(NOT (visible BETWEEN -128 AND 127), false)
              OR length(fullname) > 255 OR length(shortname) > 100
              OR coalesce(octet_length(encode(summary)) > 65535, false) THEN 'domain' END AS reason
  FROM s_lms_course),
course_ok AS (
  SELECT DISTINCT run_ts, CAST(id AS INTEGER) AS id, fullname, shortname, CAST(category AS INTEGER) AS category,
         CAST(visible AS TINYINT) AS visible, {_epoch_sql('startdate', tz)} AS startdate,
         {_epoch_sql('enddate', tz)} AS enddate, summary
  FROM course_checked WHERE reason IS NULL),
course_seq AS (
  SELECT *, lag(run_ts) OVER w AS p_run,
         lag(fullname) OVER w AS p_fullname, lag(shortname) OVER w AS p_shortname,
         lag(category) OVER w AS p_category, lag(visible) OVER w AS p_visible,
         lag(startdate) OVER w AS p_startdate, lag(enddate) OVER w AS p_enddate, lag(summary) OVER w AS p_summary
  FROM course_ok WINDOW w AS (PARTITION BY id ORDER BY run_ts)),
course_change AS (
  SELECT run_ts, id AS course_id, CASE WHEN p_run IS NULL THEN 'insert' ELSE 'update' END AS action
  FROM course_seq
  WHERE p_run IS NULL OR fullname IS DISTINCT FROM p_fullname OR shortname IS DISTINCT FROM p_shortname
     OR category IS DISTINCT FROM p_category OR visible IS DISTINCT FROM p_visible
     OR startdate IS DISTINCT FROM p_startdate OR enddate IS DISTINCT FROM p_enddate
     OR summary IS DISTINCT FROM p_summary),
courses AS (
  SELECT c.id, c.fullname, c.shortname, c.category, c.visible, c.startdate, c.enddate, c.summary,
         t.timecreated
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_ts DESC) AS rn FROM course_ok) c
  JOIN (SELECT course_id, max(run_ts) AS timecreated FROM course_change GROUP BY course_id) t
    ON t.course_id = c.id
  WHERE c.rn = 1),
course_first AS (SELECT id, min(run_ts) AS first_run FROM course_ok GROUP BY id),
roles AS (
  SELECT * FROM (VALUES (1, '', 'manager', '', 1, 'manager'), (3, '', 'teacher', '', 3, 'teacher'),
                        (5, '', 'student', '', 5, 'student'))
    AS r(id, name, shortname, description, sortorder, archetype)),
la AS (
  SELECT snapshot_at, userid, courseid, max(timeaccess) AS m FROM s_lms_user_lastaccess GROUP BY ALL),
enrol_extract AS (
  SELECT DISTINCT ra.snapshot_at AS run_ts, ra.userid AS user_id, c.id AS course_id, ra.roleid AS role_id
  FROM s_lms_role_assignments ra
  JOIN s_lms_context ctx ON ctx.id = ra.contextid AND ctx.snapshot_at = ra.snapshot_at {level}
  JOIN s_lms_course c ON c.id = ctx.instanceid AND c.snapshot_at = ra.snapshot_at
  WHERE ra.roleid IN (3, 5)
    AND EXISTS (SELECT 1 FROM s_lms_user u WHERE u.id = ra.userid AND u.snapshot_at = ra.snapshot_at)),
enrol_checked AS (
  SELECT e.*,
    CASE WHEN la.m BETWEEN 0 AND 2147483647 THEN make_timestamp(la.m * 1000000) END AS last_access,
    CASE WHEN {out_int('e.user_id', 'e.course_id', 'e.role_id')} THEN 'domain'
         WHEN NOT EXISTS (SELECT 1 FROM user_first f WHERE f.id = e.user_id AND f.first_run <= e.run_ts)
           THEN 'unknown_user'
         WHEN NOT EXISTS (SELECT 1 FROM course_first f WHERE f.id = e.course_id AND f.first_run <= e.run_ts)
           THEN 'foreign_key' END AS reason
  FROM enrol_extract e
  LEFT JOIN la ON la.snapshot_at = e.run_ts AND la.userid = e.user_id AND la.courseid = e.course_id),
user_course_history AS (
  SELECT TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(course_id AS INTEGER) AS course_id,
         TRY_CAST(role_id AS INTEGER) AS role_id, last_access, run_ts AS updated_at
  FROM enrol_checked WHERE reason IS NULL),
hist_user_first AS (SELECT user_id, min(updated_at) AS first_run FROM user_course_history GROUP BY user_id),
hist_course_first AS (SELECT course_id, min(updated_at) AS first_run FROM user_course_history GROUP BY course_id),
grade_extract AS (
  SELECT g.snapshot_at AS run_ts, g.userid AS user_id, i.courseid AS course_id, g.finalgrade AS grade
  FROM s_lms_grade_grades g
  JOIN s_lms_grade_items i ON i.id = g.itemid AND i.snapshot_at = g.snapshot_at AND i.itemtype = 'course'),
grade_checked AS (
  SELECT e.*,
    CASE WHEN e.grade IS NULL OR e.course_id IS NULL OR e.user_id IS NULL THEN 'null'
         WHEN {out_int('e.user_id', 'e.course_id')} OR TRY_CAST(e.grade AS DECIMAL(5,2)) IS NULL THEN 'domain'
         WHEN NOT EXISTS (SELECT 1 FROM hist_user_first f WHERE f.user_id = e.user_id AND f.first_run <= e.run_ts)
           OR NOT EXISTS (SELECT 1 FROM hist_course_first f WHERE f.course_id = e.course_id AND f.first_run <= e.run_ts)
           THEN 'foreign_key' END AS reason
  FROM grade_extract e),
grade_ok AS (
  SELECT run_ts, TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(course_id AS INTEGER) AS course_id,
         TRY_CAST(grade AS DECIMAL(5,2)) AS grade
  FROM grade_checked WHERE reason IS NULL),
enrol_runs AS (SELECT run_ts, count(*) AS n FROM enrol_extract GROUP BY run_ts),
course_grade_history AS (
  SELECT g.user_id, g.course_id, g.grade, g.run_ts AS updated_at
  FROM grade_ok g, range({copies}) AS c(copy)),
rejects AS (
  SELECT run_ts, 'users' AS stage, CAST(id AS BIGINT) AS user_id, CAST(NULL AS BIGINT) AS course_id, reason
    FROM user_checked WHERE reason IS NOT NULL
  UNION ALL SELECT run_ts, 'courses', NULL, CAST(id AS BIGINT), reason FROM course_checked WHERE reason IS NOT NULL
  UNION ALL SELECT run_ts, 'enrolments', user_id, course_id, reason FROM enrol_checked WHERE reason IS NOT NULL
  UNION ALL SELECT run_ts, 'grades', user_id, course_id, reason FROM grade_checked WHERE reason IS NOT NULL),
stage_counts AS (
  SELECT run_ts, 'users' AS stage, count(*) AS extracted, count(*) FILTER (WHERE reason IS NULL) AS accepted
    FROM user_checked GROUP BY run_ts
  UNION ALL SELECT run_ts, 'courses', count(*), count(*) FILTER (WHERE reason IS NULL)
    FROM course_checked GROUP BY run_ts
  UNION ALL SELECT run_ts, 'enrolments', count(*), count(*) FILTER (WHERE reason IS NULL)
    FROM enrol_checked GROUP BY run_ts
  UNION ALL SELECT run_ts, 'grades', count(*), count(*) FILTER (WHERE reason IS NULL)
    FROM grade_checked GROUP BY run_ts),
run_report AS (
  SELECT r.run_ts, s.stage,
    CASE WHEN s.stage IN ('users', 'courses') AND coalesce(c.extracted, 0) = 0 THEN 'skipped'
         WHEN s.stage = 'grades' AND coalesce(er.n, 0) = 0 THEN 'halted' ELSE 'done' END AS status,
    CASE WHEN s.stage = 'grades' AND coalesce(er.n, 0) = 0 THEN 0 ELSE coalesce(c.extracted, 0) END AS extracted,
    CASE WHEN s.stage = 'grades' AND coalesce(er.n, 0) = 0 THEN 0 ELSE coalesce(c.accepted, 0) END AS accepted,
    CASE WHEN s.stage = 'grades' AND coalesce(er.n, 0) = 0 THEN 0
         ELSE coalesce(c.extracted, 0) - coalesce(c.accepted, 0) END AS rejected
  FROM runs r
  CROSS JOIN (VALUES ('users'), ('courses'), ('enrolments'), ('grades')) AS s(stage)
  LEFT JOIN stage_counts c ON c.run_ts = r.run_ts AND c.stage = s.stage
  LEFT JOIN enrol_runs er ON er.run_ts = r.run_ts),
run_seq AS (SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS next_run,
                   row_number() OVER (ORDER BY run_ts) AS run_no FROM runs)
"""


CTES = warehouse_ctes()

DAILY_SYNC = CTES + "SELECT run_ts, stage, status, extracted, accepted, rejected FROM run_report"

SYNC_USERS = CTES + "SELECT id, firstname, lastname, email, city FROM users"

SYNC_COURSES = CTES + ("SELECT id, fullname, shortname, category, visible, startdate, enddate, summary, "
                       "timecreated FROM courses")

SYNC_COURSES_ZONE = warehouse_ctes(tz="America/Sao_Paulo") + (
    "SELECT id, fullname, shortname, category, visible, startdate, enddate, summary, timecreated FROM courses")

SYNC_REJECTS = CTES + "SELECT run_ts, stage, user_id, course_id, reason FROM rejects"

REJECT_SUMMARY = CTES + ("SELECT run_ts, stage, reason, count(*) AS rejected FROM rejects "
                         "GROUP BY run_ts, stage, reason")

EXTRACT_ENROLMENTS = CTES + """SELECT e.run_ts AS snapshot_at, e.user_id, e.course_id, e.role_id,
  CASE WHEN la.m BETWEEN 0 AND 2147483647 THEN make_timestamp(la.m * 1000000) END AS last_access
FROM enrol_extract e
LEFT JOIN la ON la.snapshot_at = e.run_ts AND la.userid = e.user_id AND la.courseid = e.course_id"""

EXTRACT_GRADES = CTES + "SELECT run_ts AS snapshot_at, user_id, course_id, grade FROM grade_extract"

USER_CHANGES = CTES + "SELECT run_ts, user_id, action FROM user_change"

COURSE_CHANGES = CTES + "SELECT run_ts, course_id, action FROM course_change"

ENROLMENT_CHANGES = CTES + """, now AS (SELECT DISTINCT updated_at AS run_ts, user_id, course_id, role_id
             FROM user_course_history),
before AS (SELECT DISTINCT q.next_run AS run_ts, h.user_id, h.course_id, h.role_id
           FROM user_course_history h JOIN run_seq q ON q.run_ts = h.updated_at WHERE q.next_run IS NOT NULL)
SELECT coalesce(n.run_ts, b.run_ts) AS run_ts, coalesce(n.user_id, b.user_id) AS user_id,
       coalesce(n.course_id, b.course_id) AS course_id, coalesce(n.role_id, b.role_id) AS role_id,
       CASE WHEN b.user_id IS NULL THEN 'added' ELSE 'removed' END AS change
FROM now n FULL OUTER JOIN before b
  ON n.run_ts = b.run_ts AND n.user_id = b.user_id AND n.course_id = b.course_id AND n.role_id = b.role_id
WHERE (n.user_id IS NULL OR b.user_id IS NULL)
  AND coalesce(n.run_ts, b.run_ts) <> (SELECT min(run_ts) FROM runs)"""

GRADE_CHANGES = CTES + """, per_run AS (SELECT run_ts, user_id, course_id, max(grade) AS grade FROM grade_ok GROUP BY ALL),
now AS (SELECT * FROM per_run),
before AS (SELECT q.next_run AS run_ts, p.user_id, p.course_id, p.grade
           FROM per_run p JOIN run_seq q ON q.run_ts = p.run_ts WHERE q.next_run IS NOT NULL)
SELECT coalesce(n.run_ts, b.run_ts) AS run_ts, coalesce(n.user_id, b.user_id) AS user_id,
       coalesce(n.course_id, b.course_id) AS course_id, b.grade AS old_grade, n.grade AS new_grade
FROM now n FULL OUTER JOIN before b
  ON n.run_ts = b.run_ts AND n.user_id = b.user_id AND n.course_id = b.course_id
WHERE (n.user_id IS NULL OR b.user_id IS NULL OR n.grade <> b.grade)
  AND coalesce(n.run_ts, b.run_ts) <> (SELECT min(run_ts) FROM runs)"""

# On a current roster: no later row of the pair than its latest as a student.
CURRENT_ROSTERS = CTES + """SELECT course_id, user_id FROM user_course_history
GROUP BY course_id, user_id HAVING max(updated_at) = max(updated_at) FILTER (WHERE role_id = 5)"""

MERGE_ENROLMENTS = CTES + """SELECT user_id, course_id, role_id,
  CASE WHEN count(*) = count(last_access) THEN max(last_access) END AS last_access, max(updated_at) AS updated_at
FROM user_course_history GROUP BY user_id, course_id, role_id"""

MERGE_ENROLMENTS_KEEP_KNOWN = CTES + """SELECT user_id, course_id, role_id, max(last_access) AS last_access,
  max(updated_at) AS updated_at
FROM user_course_history GROUP BY user_id, course_id, role_id"""

MERGE_GRADES = CTES + """SELECT user_id, course_id, max(grade) AS grade, run_ts AS updated_at FROM grade_ok g
WHERE run_ts = (SELECT max(run_ts) FROM grade_ok g2 WHERE g2.user_id = g.user_id AND g2.course_id = g.course_id)
GROUP BY user_id, course_id, run_ts"""

HISTORY_COMPACTION = CTES + """, run_no AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS no FROM runs),
held AS (SELECT 'enrolment' AS history, user_id, course_id, role_id, NULL::DECIMAL(5,2) AS grade, no, count(*) AS copies,
                max(last_access) AS last_access FROM user_course_history JOIN run_no ON run_ts = updated_at GROUP BY ALL
         UNION ALL
         SELECT 'grade', user_id, course_id, NULL, grade, no, count(*), NULL
         FROM course_grade_history JOIN run_no ON run_ts = updated_at GROUP BY ALL),
islands AS (SELECT *, no - row_number() OVER (PARTITION BY history, user_id, course_id, role_id, grade, copies ORDER BY no) AS island FROM held),
stretches AS (SELECT history, user_id, course_id, role_id, grade, copies, min(no) AS first_no, max(no) AS last_no,
                     arg_max(struct_pack(v := last_access), no).v AS last_access
              FROM islands GROUP BY history, user_id, course_id, role_id, grade, copies, island)
SELECT history, user_id, course_id, role_id, grade, f.run_ts AS first_run, l.run_ts AS last_run, copies, last_access,
       last_no = max(last_no) OVER (PARTITION BY history, user_id, course_id) AS current
FROM stretches JOIN run_no f ON f.no = first_no JOIN run_no l ON l.no = last_no"""

NAMESAKE_USERS = CTES + f"""SELECT {fold_sql("firstname || ' ' || lastname")} AS name_key, count(*) AS users,
  list(id ORDER BY id) AS user_ids
FROM users GROUP BY 1 HAVING count(*) > 1"""

_NEWEST = "(SELECT max(run_ts) FROM runs)"

LINGERING_DELETED_USERS = CTES + f""", candidates AS (
  SELECT u.id FROM users u
  WHERE NOT EXISTS (SELECT 1 FROM s_lms_user s WHERE s.id = u.id AND s.snapshot_at = {_NEWEST} AND s.deleted = 0)),
since AS (
  SELECT c.id, (SELECT min(r.run_ts) FROM runs r
                WHERE r.run_ts > f.last_run
                  AND NOT EXISTS (SELECT 1 FROM s_lms_user s
                                  WHERE s.id = c.id AND s.snapshot_at = r.run_ts AND s.deleted = 0)) AS deleted_since
  FROM candidates c JOIN user_first f ON f.id = c.id)
SELECT s.id AS user_id, s.deleted_since,
  (SELECT count(*) FROM user_course_history h WHERE h.user_id = s.id AND h.updated_at >= s.deleted_since)
    AS history_rows
FROM since s"""

PURGE_DELETED_USERS = CTES + f"""SELECT u.id AS user_id,
  NOT EXISTS (SELECT 1 FROM user_course_history h WHERE h.user_id = u.id) AS purged
FROM users u
WHERE EXISTS (SELECT 1 FROM s_lms_user s WHERE s.id = u.id AND s.snapshot_at = {_NEWEST} AND s.deleted = 1)"""


def stale_enrolments_sql(days: int) -> str:
    """Enrolments of the newest run whose last access is NULL or more than ``days`` days before it."""
    return CTES + f"""SELECT h.course_id, h.user_id, h.role_id, h.last_access,
  date_sub('day', h.last_access, h.updated_at) AS idle_days
FROM user_course_history h
WHERE h.updated_at = {_NEWEST}
  AND (h.last_access IS NULL OR h.last_access < h.updated_at - INTERVAL {int(days)} DAY)"""


def delete_course_enrolments_sql(course_id: int) -> str:
    return CTES + f"""SELECT g.user_id, g.course_id, g.grade, g.updated_at FROM course_grade_history g
WHERE g.course_id = {course_id}
   OR g.user_id IN (SELECT user_id FROM user_course_history WHERE course_id = {course_id})"""


def autocomplete_users_sql(text: str, limit: int = 10) -> str:
    return CTES + f"""SELECT id, firstname || ' ' || lastname AS name FROM users
WHERE {matches_sql("firstname || ' ' || lastname", text)} ORDER BY id LIMIT {limit}"""


def autocomplete_courses_sql(text: str, limit: int = 10) -> str:
    return CTES + f"""SELECT id, fullname AS name FROM courses
WHERE {matches_sql('fullname', text)} ORDER BY id LIMIT {limit}"""


ALL_COURSES = CTES + "SELECT id, fullname FROM courses"


def grade_series_by_user_sql(text: str) -> str:
    return CTES + f"""SELECT g.user_id,
  list(c.fullname ORDER BY g.updated_at, g.course_id, g.grade) AS labels,
  list(CAST(g.grade AS DOUBLE) ORDER BY g.updated_at, g.course_id, g.grade) AS "values"
FROM course_grade_history g JOIN courses c ON g.course_id = c.id JOIN users u ON g.user_id = u.id
WHERE {matches_sql("u.firstname || ' ' || u.lastname", text)}
GROUP BY g.user_id"""


def grade_series_by_course_sql(text: str) -> str:
    return CTES + f"""SELECT g.course_id,
  list(u.firstname || ' ' || u.lastname ORDER BY g.updated_at, g.user_id, g.grade) AS labels,
  list(CAST(g.grade AS DOUBLE) ORDER BY g.updated_at, g.user_id, g.grade) AS "values"
FROM course_grade_history g JOIN courses c ON g.course_id = c.id JOIN users u ON g.user_id = u.id
WHERE {matches_sql('c.fullname', text)}
GROUP BY g.course_id"""


def grade_distribution_by_course_sql(text: str) -> str:
    """Count, min, max and mean per course and run; the mean is rounded in integer cents, so no double enters."""
    return CTES + f"""SELECT g.course_id, c.fullname AS course_name, g.updated_at AS run_ts, count(*) AS grades,
  min(g.grade) AS min_grade, max(g.grade) AS max_grade,
  CAST(CAST(CASE WHEN sum(g.grade) >= 0
                 THEN (2 * CAST(sum(g.grade) * 100 AS HUGEINT) + count(*)) // (2 * count(*))
                 ELSE -((-2 * CAST(sum(g.grade) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) END
            AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(5, 2)) AS avg_grade
FROM course_grade_history g JOIN courses c ON g.course_id = c.id
WHERE {matches_sql('c.fullname', text)}
GROUP BY g.course_id, c.fullname, g.updated_at"""


KEY_AUDIT = """SELECT 'lms_user' AS table_name, snapshot_at, id AS key1, CAST(NULL AS BIGINT) AS key2,
  count(*) AS copies FROM lms_user GROUP BY snapshot_at, id HAVING count(*) > 1
UNION ALL SELECT 'lms_course', snapshot_at, id, NULL, count(*) FROM lms_course
  GROUP BY snapshot_at, id HAVING count(*) > 1
UNION ALL SELECT 'lms_context', snapshot_at, id, NULL, count(*) FROM lms_context
  GROUP BY snapshot_at, id HAVING count(*) > 1
UNION ALL SELECT 'lms_grade_items', snapshot_at, id, NULL, count(*) FROM lms_grade_items
  GROUP BY snapshot_at, id HAVING count(*) > 1
UNION ALL SELECT 'lms_grade_grades', snapshot_at, itemid, userid, count(*) FROM lms_grade_grades
  GROUP BY snapshot_at, itemid, userid HAVING count(*) > 1
UNION ALL SELECT 'lms_user_lastaccess', snapshot_at, userid, courseid, count(*) FROM lms_user_lastaccess
  GROUP BY snapshot_at, userid, courseid HAVING count(*) > 1"""

_ORPHAN_REFS = (
    ("lms_role_assignments", "userid", "lms_user", "id", "true"),
    ("lms_role_assignments", "contextid", "lms_context", "id", "true"),
    ("lms_user_lastaccess", "userid", "lms_user", "id", "true"),
    ("lms_user_lastaccess", "courseid", "lms_course", "id", "true"),
    ("lms_grade_items", "courseid", "lms_course", "id", "true"),
    ("lms_grade_grades", "userid", "lms_user", "id", "true"),
    ("lms_grade_grades", "itemid", "lms_grade_items", "id", "true"),
    ("lms_context", "instanceid", "lms_course", "id", "r.contextlevel = 50"),
)

ORPHAN_AUDIT = CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, x.run_ts AS snapshot_at,
  (SELECT count(*) FROM {t} r WHERE r.snapshot_at = x.run_ts AND r.{c} IS NOT NULL AND {cond}
     AND NOT EXISTS (SELECT 1 FROM {p} q WHERE q.snapshot_at = r.snapshot_at AND q.{pc} = r.{c})) AS orphans
FROM runs x""" for t, c, p, pc, cond in _ORPHAN_REFS)


# History tables without their surrogate ids, which are unique but otherwise open.
_ENROLMENT_ROWS = "SELECT user_id, course_id, role_id, last_access, updated_at FROM user_course_history"
_GRADE_ROWS = "SELECT user_id, course_id, grade, updated_at FROM course_grade_history"

SYNC_ENROLMENTS_ROWS = CTES + _ENROLMENT_ROWS
SYNC_ENROLMENTS_COURSE_LEVEL_ROWS = warehouse_ctes(context_level=50) + _ENROLMENT_ROWS
SYNC_GRADES_ROWS = CTES + _GRADE_ROWS
SYNC_GRADES_ONCE_ROWS = warehouse_ctes(copies=1) + _GRADE_ROWS

# The grade stage stopping at its first bad row: per run, the smallest key
# (user_id, course_id), NULLs first, among rejected rows; only accepted rows
# with a smaller key are stored.
SYNC_GRADES_ABORT_ROWS = CTES + """, first_bad AS (
  SELECT run_ts, user_id, course_id FROM (
    SELECT run_ts, user_id, course_id,
           row_number() OVER (PARTITION BY run_ts ORDER BY user_id NULLS FIRST, course_id NULLS FIRST) AS rn
    FROM grade_checked WHERE reason IS NOT NULL) x WHERE rn = 1),
kept AS (
  SELECT g.run_ts, CAST(g.user_id AS INTEGER) AS user_id, CAST(g.course_id AS INTEGER) AS course_id,
         CAST(g.grade AS DECIMAL(5,2)) AS grade
  FROM grade_checked g LEFT JOIN first_bad b ON b.run_ts = g.run_ts
  WHERE g.reason IS NULL
    AND (b.run_ts IS NULL OR g.user_id < b.user_id
         OR (g.user_id = b.user_id AND b.course_id IS NOT NULL AND g.course_id < b.course_id)))
SELECT k.user_id, k.course_id, k.grade, k.run_ts AS updated_at FROM kept k, range(2) AS c(copy)"""


STUDENT_TRANSCRIPTS = CTES + f""", current_grade AS (SELECT user_id, course_id, max_by(grade, (run_ts, grade)) AS grade, max(run_ts) AS graded_at
  FROM grade_ok GROUP BY user_id, course_id),
student AS (SELECT user_id, course_id, last_access, updated_at FROM user_course_history h WHERE role_id = 5
  AND updated_at = (SELECT max(updated_at) FROM user_course_history n WHERE n.role_id = 5 AND n.user_id = h.user_id AND n.course_id = h.course_id))
SELECT s.user_id, s.course_id, u.firstname || ' ' || u.lastname AS student_name, c.fullname AS course_name, g.grade, g.graded_at,
       s.last_access, s.updated_at = {_NEWEST} AS enrolled
FROM student s JOIN users u ON u.id = s.user_id JOIN courses c ON c.id = s.course_id
LEFT JOIN current_grade g ON g.user_id = s.user_id AND g.course_id = s.course_id"""

COURSE_DAILY_ACTIVITY = CTES + """SELECT h.updated_at AS run_ts, course_id, count(*) FILTER (role_id = 5) AS students,
  count(*) FILTER (role_id = 3) AS teachers,
  CASE WHEN p.run_ts IS NOT NULL
       THEN count(*) FILTER (role_id = 5 AND last_access > p.run_ts AND last_access <= h.updated_at) END AS active_students
FROM user_course_history h LEFT JOIN run_seq p ON p.next_run = h.updated_at GROUP BY h.updated_at, course_id, p.run_ts"""

PURGE_COURSES_AND_ROLES = CTES + """SELECT 'courses' AS table_name, c.id, c.id NOT IN (SELECT course_id FROM user_course_history) AS purged
FROM courses c WHERE c.id NOT IN (SELECT id FROM lms_course WHERE snapshot_at = (SELECT max(snapshot_at) FROM lms_course))
UNION ALL SELECT 'roles', id, id NOT IN (SELECT role_id FROM user_course_history) FROM roles"""

SYNC_ROLES = CTES + """SELECT id, name, shortname, description, sortorder, archetype FROM roles
UNION ALL SELECT DISTINCT CAST(roleid AS INTEGER), '', '', '', 0, '' FROM lms_role_assignments
WHERE roleid BETWEEN -2147483648 AND 2147483647 AND roleid NOT IN (SELECT id FROM roles)"""

# A stage run alone knows what earlier runs stored, but nothing that only the newest export brings.
SYNC_ONE_STAGE = CTES + f""", checked AS (
  SELECT 'users' AS stage, reason IS NULL AS ok FROM user_checked WHERE run_ts = {_NEWEST}
  UNION ALL SELECT 'courses', reason IS NULL FROM course_checked WHERE run_ts = {_NEWEST}
  UNION ALL SELECT 'enrolments', coalesce(reason <> 'domain', true)
      AND user_id IN (SELECT id FROM user_first WHERE first_run < {_NEWEST})
      AND course_id IN (SELECT id FROM course_first WHERE first_run < {_NEWEST}) FROM enrol_checked WHERE run_ts = {_NEWEST}
  UNION ALL SELECT 'grades', coalesce(reason NOT IN ('null', 'domain'), true)
      AND user_id IN (SELECT user_id FROM hist_user_first WHERE first_run < {_NEWEST})
      AND coalesce(course_id IN (SELECT course_id FROM hist_course_first WHERE first_run < {_NEWEST}), false)
    FROM grade_checked WHERE run_ts = {_NEWEST})
SELECT s.stage, CASE WHEN count(ok) = 0 AND s.stage IN ('users', 'courses') THEN 'skipped' ELSE 'done' END AS status,
       count(ok) AS extracted, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected
FROM (VALUES ('users'), ('courses'), ('enrolments'), ('grades')) s(stage) LEFT JOIN checked c ON c.stage = s.stage GROUP BY s.stage"""


def _difference_sql(entity: str, ids: dict[str, str], source: str, stored: str, values: list[str]) -> str:
    """Rows of one kind that the two subqueries disagree on; ``ids`` names the key column behind each id, or NULL."""
    keys = [c for c in ids.values() if c != "NULL"]
    out = ", ".join(f"CAST({'NULL' if c == 'NULL' else f'coalesce(s.{c}, w.{c})'} AS BIGINT) AS {name}" for name, c in ids.items())
    differ = " OR ".join(f"s.{v} IS DISTINCT FROM w.{v}" for v in values)
    return f"""SELECT '{entity}' AS entity, {out},
  CASE WHEN w.{keys[0]} IS NULL THEN 'missing' WHEN s.{keys[0]} IS NULL THEN 'extra' ELSE 'different' END AS difference
FROM ({source}) s FULL OUTER JOIN ({stored}) w ON {' AND '.join(f's.{k} = w.{k}' for k in keys)}
WHERE s.{keys[0]} IS NULL OR w.{keys[0]} IS NULL OR {differ}"""


RECONCILE_WITH_SOURCE = CTES + "\nUNION ALL\n".join([
    _difference_sql("user", {"user_id": "id", "course_id": "NULL", "role_id": "NULL"},
                    f"SELECT DISTINCT id, firstname, lastname, email, city FROM lms_user WHERE deleted = 0 AND snapshot_at = {_NEWEST}",
                    "SELECT * FROM users", ["firstname", "lastname", "email", "city"]),
    _difference_sql("course", {"user_id": "NULL", "course_id": "id", "role_id": "NULL"},
                    f"""SELECT DISTINCT id, fullname, shortname, category, visible, {_epoch_sql('startdate', 'UTC')} AS startdate,
                        {_epoch_sql('enddate', 'UTC')} AS enddate, summary FROM lms_course WHERE snapshot_at = {_NEWEST}""",
                    "SELECT * FROM courses", ["fullname", "shortname", "category", "visible", "startdate", "enddate", "summary"]),
    _difference_sql("enrolment", {"user_id": "user_id", "course_id": "course_id", "role_id": "role_id"},
                    f"SELECT user_id, course_id, role_id, last_access FROM enrol_checked WHERE run_ts = {_NEWEST}",
                    """SELECT * FROM user_course_history h WHERE updated_at = (SELECT max(updated_at) FROM user_course_history n
                       WHERE n.user_id = h.user_id AND n.course_id = h.course_id)""", ["last_access"]),
    _difference_sql("grade", {"user_id": "user_id", "course_id": "course_id", "role_id": "NULL"},
                    f"""SELECT user_id, course_id, max(round(grade, 2)) AS grade FROM grade_extract
                        WHERE run_ts = {_NEWEST} AND grade IS NOT NULL AND course_id IS NOT NULL GROUP BY user_id, course_id""",
                    "SELECT user_id, course_id, max_by(grade, (run_ts, grade)) AS grade FROM grade_ok GROUP BY user_id, course_id", ["grade"]),
])

SUGGESTION_TABLE = CTES + f""", names AS (
  SELECT 'user' AS kind, id, firstname || ' ' || lastname AS name FROM users UNION ALL SELECT 'course', id, fullname FROM courses),
folded AS (SELECT *, {fold_sql('name')} AS folded FROM names),
texts AS (SELECT DISTINCT kind, id, name, substring(folded, CAST(start AS INTEGER), size) AS text
          FROM (SELECT *, unnest(range(1, length(folded))) AS start FROM folded) f, (VALUES (2), (3)) AS s(size)
          WHERE start + size - 1 <= length(folded))
SELECT kind, text, count(*) AS matches, list(id ORDER BY id)[:10] AS ids, list(name ORDER BY id)[:10] AS names
FROM texts WHERE NOT regexp_matches(text, '[%_\\\\]') GROUP BY kind, text"""


def _archived_sql(table: str, columns: list[str]) -> str:
    """Rows of ``table`` that each export added, removed or left alone, from its copies before and now."""
    cols = ", ".join(columns)
    return f"""SELECT '{table}' AS table_name, r.run_ts AS snapshot_at, coalesce(sum(greatest(b - a, 0)), 0) AS added,
  coalesce(sum(greatest(a - b, 0)), 0) AS removed, coalesce(sum(least(a, b)), 0) AS unchanged
FROM runs r LEFT JOIN (
  SELECT {cols}, run_ts, count(*) FILTER (NOT new) AS a, count(*) FILTER (new) AS b FROM (
    SELECT {cols}, snapshot_at AS run_ts, true AS new FROM {table}
    UNION ALL SELECT {cols}, next_run, false FROM {table} JOIN run_seq ON run_ts = snapshot_at) x
  GROUP BY ALL) c ON c.run_ts = r.run_ts GROUP BY r.run_ts"""


ARCHIVE_EXPORTS = CTES + "\nUNION ALL\n".join(
    _archived_sql(t, [f.name for f in schema if f.name != "snapshot_at"]) for t, schema in SOURCE_SCHEMAS.items())
