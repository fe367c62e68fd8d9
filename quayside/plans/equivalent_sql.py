"""What some of the jobs compute, stated once more as DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from quayside.functions.values import FALSE_TOKENS, NULL_TOKENS, TRUE_TOKENS

_DEAL_VALUE_COLUMNS = (
    "product_id, account_no, branch_code, amount, rate, term_months, deal_date, is_open, note,"
    " reserve"
)
_DEAL_CELL_COLUMNS = f"deal_id, line_no, {_DEAL_VALUE_COLUMNS}"
_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_INTEGER_PATTERN = rf"'{_WHITESPACE_PATTERN}[+-]?\d+{_WHITESPACE_PATTERN}'"
_NUMBER_PATTERN = rf"'(?i){_WHITESPACE_PATTERN}[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?){_WHITESPACE_PATTERN}'"
_DECIMAL_PATTERN = rf"'{_WHITESPACE_PATTERN}[+-]?\d+([.,]\d+)?{_WHITESPACE_PATTERN}'"


def _text(name: str) -> str:
    return f"CASE WHEN {name} NOT IN {NULL_TOKENS} THEN {name} END"


def _texts(names: str) -> str:
    return ", ".join(f"{_text(name)} AS {name}" for name in names.split(", "))


def _bigint(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, {_INTEGER_PATTERN}) THEN try_cast({name} AS BIGINT) END"


def _double(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, {_NUMBER_PATTERN}) THEN try_cast({name} AS DOUBLE) END"


def _boolean(name: str) -> str:
    return f"CASE WHEN {name} IN {TRUE_TOKENS + FALSE_TOKENS} THEN {name} IN {TRUE_TOKENS} END"


def _money(name: str) -> str:
    value = f"try_cast(replace({name}, ',', '.') AS DECIMAL(18, 2))"
    return f"CASE WHEN regexp_full_match({name}, {_DECIMAL_PATTERN}) THEN {value} END"


def _names_where(names: str, condition: str) -> str:
    cases = (
        f"CASE WHEN {condition.format(n)} THEN '{n}' END"
        for n in sorted(names.split(", "))
    )
    return f"[name FOR name IN [{', '.join(cases)}] IF name IS NOT NULL]"


_KEYED_DEALS = f"""(
    FROM (
        SELECT row_id, extract_date, received_at, {_bigint("deal_id")} AS deal_id,
               {_bigint("line_no")} AS line_no, {_texts(_DEAL_VALUE_COLUMNS)}
        FROM deal_rows
    )
    WHERE deal_id IS NOT NULL AND line_no IS NOT NULL
)"""


def _calendar(table: str) -> str:
    return f"""(
        SELECT extract_date, row_number() OVER days AS day_no,
               lead(extract_date) OVER days AS next_date
        FROM (SELECT DISTINCT extract_date FROM {table})
        WINDOW days AS (ORDER BY extract_date)
    )"""


NORMALIZED_DEAL_ROWS = f"SELECT row_id, {_texts(_DEAL_CELL_COLUMNS)} FROM deal_rows"

_CONVERTED_COLUMNS = (
    "deal_id, line_no, product_id, amount, rate, term_months, deal_date, is_open"
)
DEALS_UNDER_DECLARED_SCHEMA = rf"""
WITH typed AS (
    SELECT row_id, {_bigint("deal_id")} AS deal_id, {_bigint("line_no")} AS line_no,
           {_bigint("product_id")} AS product_id, {_texts("account_no, branch_code")},
           {_money("amount")} AS amount, {_money("rate")} AS rate,
           {_bigint("term_months")} AS term_months,
           CASE WHEN regexp_full_match(deal_date, '\d\d\d\d-\d\d-\d\d|\d\d\.\d\d\.\d\d\d\d')
                     AND year(parsed) >= 1900 THEN parsed::DATE END AS deal_date,
           {_boolean("is_open")} AS is_open
    FROM (SELECT *, try_strptime(deal_date, ['%Y-%m-%d', '%d.%m.%Y']) AS parsed FROM deal_rows)
)
SELECT typed.*,
       {_names_where(_CONVERTED_COLUMNS, "typed.{0} IS NULL AND cells.{0} IS NOT NULL")} AS bad_columns
FROM typed JOIN ({NORMALIZED_DEAL_ROWS}) cells USING (row_id)
"""

DEAL_SNAPSHOT_DIFFERENCES = f"""
WITH cells AS (
    SELECT extract_date, day_no, next_date, {_texts(_DEAL_CELL_COLUMNS)}
    FROM deal_rows JOIN {_calendar("deal_rows")} USING (extract_date)
)
SELECT extract_date, {_DEAL_CELL_COLUMNS}, count(*) FILTER (earlier) AS n_before,
       count(*) FILTER (NOT earlier) AS n_after
FROM (
    SELECT extract_date, false AS earlier, {_DEAL_CELL_COLUMNS} FROM cells WHERE day_no > 1
    UNION ALL
    SELECT next_date, true, {_DEAL_CELL_COLUMNS} FROM cells WHERE next_date IS NOT NULL
)
GROUP BY ALL
HAVING n_before <> n_after
"""

MERGED_DEALS = f"""
WITH winners AS (
    SELECT *, [{_DEAL_VALUE_COLUMNS}] AS content
    FROM {_KEYED_DEALS} JOIN {_calendar("deal_rows")} USING (extract_date)
    QUALIFY row_number() OVER (
        PARTITION BY deal_id, line_no, day_no ORDER BY received_at DESC, row_id DESC) = 1
), events AS (
    SELECT *, lag(day_no) OVER days IS DISTINCT FROM day_no - 1 AS inserted,
           lag(content) OVER days IS DISTINCT FROM content AS updated
    FROM winners
    WINDOW days AS (PARTITION BY deal_id, line_no ORDER BY day_no)
)
SELECT deal_id, line_no, {_bigint("product_id")} AS product_id, {_double("amount")} AS amount,
       {_boolean("is_open")} AS is_open, note,
       max(extract_date) FILTER (inserted) OVER line AS inserted_on,
       max(extract_date) FILTER (inserted OR updated) OVER line AS changed_on
FROM events
WINDOW line AS (PARTITION BY deal_id, line_no)
QUALIFY next_date IS NULL
"""

PRODUCT_HISTORY = f"""
WITH winners AS (
    FROM (
        SELECT row_id, extract_date, received_at, {_bigint("product_id")} AS product_id,
               {_texts("product_name, product_type")}, {_double("price")} AS price
        FROM product_rows
    ) JOIN {_calendar("product_rows")} USING (extract_date)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, day_no ORDER BY received_at DESC, row_id DESC) = 1
), runs AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY product_id, product_name, product_type, price ORDER BY day_no) AS run
    FROM winners
)
SELECT product_id, min(extract_date) AS from_date, last(next_date ORDER BY day_no) AS to_date,
       product_name, product_type, price
FROM runs
GROUP BY product_id, product_name, product_type, price, run
"""

REPEATED_DEAL_KEYS = f"""
SELECT extract_date, deal_id, line_no, count(*) AS n_rows,
       count(DISTINCT [{_DEAL_VALUE_COLUMNS}]) AS n_variants,
       {_names_where(_DEAL_VALUE_COLUMNS, "count(DISTINCT [{0}]) > 1")} AS differing_columns
FROM {_KEYED_DEALS}
GROUP BY extract_date, deal_id, line_no
HAVING count(*) > 1
"""

UNMATCHED_PRODUCTS = f"""
WITH deals AS (
    SELECT extract_date, {_bigint("product_id")} AS id, count(*) AS n FROM deal_rows GROUP BY ALL
), products AS (
    SELECT extract_date, {_bigint("product_id")} AS id, count(*) AS n FROM product_rows GROUP BY ALL
)
SELECT extract_date, id AS product_id, deals.n AS n_deal_rows,
       coalesce(products.n, 0) AS n_product_rows,
       (SELECT max(earlier.extract_date) FROM products earlier
        WHERE earlier.id = deals.id AND earlier.extract_date < deals.extract_date) AS last_seen
FROM deals LEFT JOIN products USING (extract_date, id)
WHERE id IS NOT NULL AND products.n IS DISTINCT FROM 1
"""

DEAL_COLUMN_TYPES = f"""
SELECT extract_date, column_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, {_INTEGER_PATTERN}))
                 AND count({_bigint("cell")}) < count(cell) THEN 'string'
            WHEN count({_bigint("cell")}) = count(*) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {_NUMBER_PATTERN})) THEN 'double'
            WHEN count({_boolean("cell")}) = count(cell) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) AS n_rows, count(*) - count(cell) AS n_null
FROM (SELECT extract_date, {_texts(_DEAL_CELL_COLUMNS)} FROM deal_rows)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_DEAL_CELL_COLUMNS}))
GROUP BY extract_date, column_name
"""

NEWEST_DEAL_LINES = f"""
SELECT deal_id, line_no, row_id, extract_date, {_bigint("product_id")} AS product_id,
       {_double("amount")} AS amount, {_boolean("is_open")} AS is_open
FROM {_KEYED_DEALS}
QUALIFY row_number() OVER (
    PARTITION BY deal_id, line_no ORDER BY extract_date DESC, received_at DESC, row_id DESC) = 1
"""

DEAL_PRODUCT_PAIRS = f"""
SELECT d.row_id AS deal_row_id, p.row_id AS product_row_id, d.extract_date,
       {_bigint("d.product_id")} AS product_id, {_text("p.product_type")} AS product_type,
       {_double("d.amount")} AS amount,
       make_timestamp(epoch_us(greatest(d.received_at, p.received_at))) AS ready_at
FROM deal_rows d JOIN product_rows p
  ON d.extract_date = p.extract_date AND {_bigint("d.product_id")} = {_bigint("p.product_id")}
"""

_ARRIVALS = (
    "(SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrival FROM landing_files)"
)

LATE_DELIVERIES = f"""
WITH deliveries AS (
    SELECT table_name, extract_date, count(*) AS n_files,
           count(*) FILTER (arrival >= extract_date + 1) AS n_late,
           if(n_late = n_files, 'nothing', 'some') AS seen_when_due,
           max(arrival) AS last_arrival, last_arrival::DATE + 1 AS complete_on
    FROM {_ARRIVALS}
    GROUP BY table_name, extract_date
)
SELECT *, EXISTS (
    FROM {_ARRIVALS} newer
    WHERE newer.table_name = deliveries.table_name AND newer.extract_date > deliveries.extract_date
      AND newer.arrival < deliveries.complete_on
) AS overtaken
FROM deliveries
WHERE n_late > 0
"""

ARRIVAL_BURSTS = f"""
WITH gaps AS (
    SELECT *, arrival > lag(arrival) OVER (PARTITION BY table_name ORDER BY arrival)
                        + INTERVAL 30 MINUTE AS starts
    FROM {_ARRIVALS}
), bursts AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY table_name ORDER BY arrival) AS burst
    FROM gaps
)
SELECT table_name, min(arrival) AS first_arrival, max(arrival) AS last_arrival, count(*) AS n_files,
       sum(octet_length(file_bytes))::BIGINT AS n_bytes, max(extract_date) AS newest_date
FROM bursts
GROUP BY table_name, burst
"""
