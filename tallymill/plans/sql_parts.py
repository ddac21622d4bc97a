"""Shared fragments for the plans' reference SQL, including common table expressions (CTEs)."""


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp in one of the three accepted formats, or yields null."""
    return f"""CASE
        WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {column} NOT LIKE '%/0000'
        THEN try_strptime({column}, '%m/%d/%Y')
        WHEN regexp_full_match({column}, '[0-9]{{4}}(-[0-9]{{2}}){{2}}( [0-9]{{2}}(:[0-9]{{2}}){{2}})?')
            AND {column} NOT LIKE '0000%'
        THEN try_strptime({column}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
    END"""


def parse_date_sql(column: str) -> str:
    """Build SQL that casts the result of `parse_timestamp_sql` to a date."""
    return f"CAST({parse_timestamp_sql(column)} AS DATE)"


def total(column: str) -> str:
    """Build SQL that sums the non-null amounts, defaulting to 0 if there are none."""
    return f"CAST(coalesce(sum({column}), 0) AS DECIMAL(28,2))"


def rounded_mean_sql(places: int) -> str:
    """Build SQL that rounds the mean `amount` to `places` decimals, half away from zero, in integer arithmetic."""
    total_cents = "CAST(sum(amount) * 100 AS HUGEINT)"
    count = "CAST(nullif(count(amount), 0) AS HUGEINT)"
    scaled_mean = f"sign({total_cents}) * ((2 * {10**places} * abs({total_cents}) + 100 * {count}) // (200 * {count}))"
    return f"CAST({scaled_mean} AS DECIMAL(28,0)) * {10**-places:.{places}f}"


def json_field_sql(json_expr: str, path: str) -> str:
    """Build SQL that extracts a JSON field: strings as is, other types as JSON text, null if missing or null."""
    return f"json_extract_string({json_expr}, '$.{path}')"


def user_fields_sql(user_json: str) -> str:
    """Build a select list that extracts the six users table columns from one user's JSON."""
    paths = {
        "firstname": "name.first",
        "lastname": "name.last",
        "country": "location.country",
        "username": "login.username",
        "password": "login.password",
        "email": "email",
    }
    return ", ".join(
        f"{json_field_sql(user_json, path)} AS {name}" for name, path in paths.items()
    )


def joined_cte(lines_table: str) -> str:
    """Build the `joined` CTE: order lines with an amount over 150, joined to every matching customer account row."""
    return f"""joined AS (
        SELECT l.* REPLACE ({parse_date_sql("l.purchase_date")} AS purchase_date), c.customer_name, c.type
        FROM {lines_table} l JOIN customer_accounts c USING (customer_id)
        WHERE l.amount > 150
    )"""


def merge_source_cte(order_by: str) -> str:
    """Build the `source` CTE: the latest `joined` row per order, plus all rows with a null order ID."""
    return f"""source AS (
        SELECT * FROM joined
        QUALIFY order_id IS NULL OR row_number() OVER (
            PARTITION BY order_id ORDER BY {order_by}, customer_name DESC NULLS LAST, type DESC NULLS LAST
        ) = 1
    )"""


def enriched(table: str, places: int) -> str:
    """Build the `enriched` CTE, which adds the customer's yearly average and high-value total to each row."""
    return f"""averages AS (
        SELECT customer_id, year(purchase_date) AS year, {rounded_mean_sql(places)} AS mean FROM {table} GROUP BY ALL
    ), totals AS (
        SELECT customer_id, sum(amount) AS total FROM {table} GROUP BY ALL HAVING sum(amount) > 300
    ), enriched AS (
        SELECT r.*, a.mean, t.total
        FROM {table} r
        LEFT JOIN averages a ON r.customer_id = a.customer_id AND year(r.purchase_date) = a.year
        LEFT JOIN totals t ON r.customer_id = t.customer_id
    )"""


def consumer_cycles_cte(updates_table: str) -> str:
    """Build the `cycles` CTE, which lists each tenant's successive consumer runs. Requires `WITH RECURSIVE`."""
    return f"""cycles(tenant_id, cycle, ready_at) AS (
        SELECT DISTINCT tenant_id, CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP) FROM {updates_table}
        UNION ALL
        SELECT c.tenant_id, c.cycle + 1, greatest(
            min(updated_at) FILTER (dataset = 'file_a'), min(updated_at) FILTER (dataset = 'file_b')
        )
        FROM cycles c JOIN {updates_table} u ON u.tenant_id = c.tenant_id
        WHERE dataset IN ('file_a', 'file_b') AND (c.cycle = 0 OR updated_at > c.ready_at)
        GROUP BY c.tenant_id, c.cycle
        HAVING count(DISTINCT dataset) = 2
    )"""


REPORTING_COLUMNS = "customer_id, customer_name, order_id, purchase_date, amount, type"
USER_COLUMNS = "firstname, lastname, country, username, password, email"
LATEST_FIRST_ORDER = "arrived_at DESC, line_id DESC"

FEED_SOURCE_CTE = f"{joined_cte('order_feed')}, {merge_source_cte(LATEST_FIRST_ORDER)}"

MERGED_CTE = f"""updated AS (
    SELECT r.* REPLACE (
        if(s.order_id IS NULL, r.customer_id, s.customer_id) AS customer_id,
        if(s.order_id IS NULL, r.customer_name, s.customer_name) AS customer_name
    )
    FROM reporting_orders r LEFT JOIN source s ON r.order_id = s.order_id
), inserted AS (
    SELECT * FROM source s WHERE NOT EXISTS (FROM reporting_orders r WHERE r.order_id = s.order_id)
), merged AS (
    SELECT {REPORTING_COLUMNS} FROM updated UNION ALL SELECT {REPORTING_COLUMNS} FROM inserted
)"""

CURRENT_ACCOUNTS_CTE = """current_accounts AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_name DESC NULLS LAST, type DESC NULLS LAST
    ) = 1
)"""

UNQUOTE = """lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)"""
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

FILE_LINES_CTE = rf"""split_files AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM order_files WHERE content <> ''
), numbered_lines AS (
    SELECT file_id, file_path, arrived_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM split_files
), split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
        THEN list_transform(regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1), {UNQUOTE})
    END AS fields
    FROM numbered_lines WHERE line <> ''
), headers AS (
    SELECT file_id, list_transform(fields, lambda f: lower(f)) AS names,
        list_sort(list_filter(names, lambda n: n IN ('order_id', 'customer_id', 'purchase_date', 'amount')))
            = ['amount', 'customer_id', 'order_id', 'purchase_date'] AS usable
    FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL
), judged_lines AS (
    SELECT l.*, names, CASE
        WHEN usable IS NOT TRUE THEN 'header'
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'fields'
        WHEN NOT regexp_full_match(fields[list_position(names, 'amount')], '(-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?)?')
        THEN 'amount'
    END AS problem, if(problem IS NULL, fields, NULL) AS good
    FROM split_lines l LEFT JOIN headers USING (file_id) WHERE line_no > 1
), file_lines AS (
    SELECT file_id, file_path, arrived_at, line_no, problem,
        nullif(good[list_position(names, 'order_id')], '') AS order_id,
        nullif(good[list_position(names, 'customer_id')], '') AS customer_id,
        nullif(good[list_position(names, 'purchase_date')], '') AS purchase_date,
        CAST(nullif(good[list_position(names, 'amount')], '') AS DECIMAL(18,2)) AS amount
    FROM judged_lines
)"""

RESPONSES_CTE = f"""documents AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document FROM api_responses
), results AS (
    SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
        THEN json_extract(document, '$.results[*]')
    END AS results
    FROM documents
), answers AS (
    SELECT *, {user_fields_sql("results[1]")} FROM results
), complete_answers AS (
    SELECT * FROM answers WHERE list_count([{USER_COLUMNS}]) = 6
)"""
