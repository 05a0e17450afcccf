"""Building blocks of the reference SQL that tests run on DuckDB.

Each question module keeps its own SQL beside its code; these are the common
table expressions they share. Tables are DuckDB views named like the Parquet
tables. The SQL states each result independently of the Spark plan: a plain
window picks the latest version of a summary record, where the Spark plan uses
a narrow aggregate and a broadcast semi-join.
"""

# Record number: whole-number text only, like the Spark side.
RECORD_NUMBER_SQL = (
    "CASE WHEN regexp_matches(trim(logrecno), '^[+-]?[0-9]+$') "
    "THEN TRY_CAST(trim(logrecno) AS BIGINT) END"
)

# summary: latest version of each (period, stusab)'s lowest-numbered record.
# vals: the long panel; panel: complete areas with a, b, c.
SUMMARY_CTE_SQL = f"""
rec AS (SELECT *, {RECORD_NUMBER_SQL} AS lrn FROM pl_segment1),
first_rec AS (
  SELECT period, stusab, min(lrn) AS lrn FROM rec WHERE lrn IS NOT NULL GROUP BY period, stusab
),
summary AS (
  SELECT r.* FROM rec r JOIN first_rec f USING (period, stusab, lrn)
  QUALIFY row_number() OVER (PARTITION BY r.period, r.stusab ORDER BY r.loaded_at DESC) = 1
),
vals AS (SELECT period, stusab, logrecno, loaded_at, p0010001 AS value FROM summary),
wide AS (
  SELECT stusab,
         max(CASE WHEN period = 2000 THEN value END) AS pop2000,
         max(CASE WHEN period = 2010 THEN value END) AS pop2010,
         max(CASE WHEN period = 2020 THEN value END) AS pop2020
  FROM vals GROUP BY stusab
),
panel AS (
  SELECT * FROM wide WHERE pop2000 IS NOT NULL AND pop2010 IS NOT NULL AND pop2020 IS NOT NULL
)"""


def pct_sql(x: str, y: str) -> str:
    """Exact percentage change rounded half away from zero to one decimal."""
    return (
        f"(CASE WHEN {x} <> 0 THEN sign(({y}) - ({x})) * sign({x}) * "
        f"((2000 * abs(CAST({y} AS HUGEINT) - ({x})) + abs(CAST({x} AS HUGEINT))) "
        f"// (2 * abs(CAST({x} AS HUGEINT))))::DOUBLE / 10 END)"
    )

_INT_RE = "'^[+-]?[0-9]+$'"


def int_sql(v: str) -> str:
    """Whole-number text as BIGINT, else NULL."""
    return f"(CASE WHEN regexp_matches(trim({v}), {_INT_RE}) THEN TRY_CAST(trim({v}) AS BIGINT) END)"


def period_sql(member: str = "member") -> str:
    """SQL for the period of a member name, like ``member_period``."""
    return (
        f"(CASE WHEN {member} LIKE '%.upl' THEN 2000 "
        f"ELSE TRY_CAST(nullif(regexp_extract({member}, '([0-9]{{4}})\\.pl$', 1), '') AS INTEGER) END)"
    )


def lines_cte_sql(table: str, segment: int, fields: dict[str, str], name: str = "parsed") -> str:
    """Lines of ``table`` cut by the layouts of ``segment`` into ``fields``.

    The layout rows are joined to the lines, one cell per (line, field), then
    pivoted back; fixed-width starts are running sums of the widths.
    """
    names = ", ".join(f"'{f}'" for f in fields)
    cols = []
    for f, t in fields.items():
        cell = f"max(CASE WHEN c.name = '{f}' THEN c.val END)"
        if t == "bigint":
            cell = int_sql(cell)
        elif t == "double":
            cell = f"TRY_CAST({cell} AS DOUBLE)"
        cols.append(f"{cell} AS {f}")
    return f"""
lay_{name} AS (
  SELECT period, dialect, position,
         lower(regexp_replace(regexp_replace(field_name, '^' || chr(65279), ''), chr(13) || '$', '')) AS name,
         TRY_CAST(TRY_CAST(width_text AS DOUBLE) AS BIGINT) AS width
  FROM (SELECT DISTINCT * FROM record_layouts) WHERE segment = {segment}),
lays_{name} AS (
  SELECT *, sum(width) OVER (PARTITION BY period ORDER BY position) - width + 1 AS start FROM lay_{name}),
lines_{name} AS (SELECT *, {period_sql()} AS period FROM {table}),
cells_{name} AS (
  SELECT g.archive, g.member, g.line_no, g.line, g.period, l.name,
         nullif(trim(CASE WHEN l.dialect = 'width' THEN substring(g.line, l.start::INTEGER, l.width::INTEGER)
                          WHEN l.dialect = 'names' THEN string_split(g.line, '|')[l.position]
                          ELSE string_split(g.line, ',')[l.position] END), '') AS val
  FROM lines_{name} g JOIN lays_{name} l ON l.period = g.period
  WHERE l.name IN ({names})),
{name} AS (
  SELECT c.archive, c.member, c.line_no, c.line, c.period, {", ".join(cols)}
  FROM cells_{name} c GROUP BY c.archive, c.member, c.line_no, c.line, c.period)"""


def geo_cte_sql(fields: dict[str, str]) -> str:
    """``geo``: resolved geographic records with ``lrn``; lines lacking LOGRECNO or POP100 ignored."""
    f = {"stusab": "string", "logrecno": "string", "pop100": "bigint", **fields}
    return lines_cte_sql("geo_lines", 0, f, "geo_parsed") + f""",
geo AS (
  SELECT *, {int_sql('logrecno')} AS lrn FROM geo_parsed
  WHERE {int_sql('logrecno')} IS NOT NULL AND pop100 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period, stusab, {int_sql('logrecno')}
                             ORDER BY length(line) DESC, line_no DESC) = 1)"""
