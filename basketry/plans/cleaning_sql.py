"""Reference SQL (DuckDB dialect) for the cleaned layer, used to test the Spark jobs.

The text is plain SQL over the raw exports registered as views under their
own names.  ``CLEAN_LAYER_CTES`` is a ``WITH`` prefix defining
``clean_departments``, ``clean_aisles``, ``clean_products``, ``kept_orders``
(with ``est_order_date`` and ``approx_date``) and ``clean_lines``; query
constants append their final ``SELECT``.

The customer anchor needs Spark's 64-bit xxHash of ``(user_id BIGINT, 42 INT)``
with seed 42.  It is spelt out below as unsigned 64-bit arithmetic: products
are split into 32-bit halves so that no intermediate leaves HUGEINT, and
rotations mask before shifting.
"""

from __future__ import annotations

# xxHash64 primes.
_P1 = 11400714785074694791
_P2 = 14029467366897019727
_P3 = 1609587929392839161
_P4 = 9650029242287828579
_P5 = 2870177450012600261
_M64 = (1 << 64) - 1
_SEED = 42


def _u(v: int) -> str:
    return f"{v & _M64}::UBIGINT"


def _mul(a: str, k: int) -> str:
    """(a * k) mod 2^64 for a UBIGINT column ``a`` and a constant ``k``."""
    k_lo, k_hi = k & 0xFFFFFFFF, k >> 32
    return (
        f"((({a} & 4294967295)::HUGEINT * {k_lo} "
        f"+ (((({a} >> 32)::HUGEINT * {k_lo} + ({a} & 4294967295)::HUGEINT * {k_hi}) & 4294967295) << 32))"
        f" & {_M64})::UBIGINT"
    )


def _add(a: str, k: int) -> str:
    return f"(({a}::HUGEINT + {k & _M64}) & {_M64})::UBIGINT"


def _rotl(a: str, r: int) -> str:
    return f"((({a} & {_u((1 << (64 - r)) - 1)}) << {r}) | ({a} >> {64 - r}))"


def _steps_hash_long_then_int() -> list[str]:
    """Expressions over column ``x``, applied in sequence, giving Spark's xxhash64(x, 42)."""
    h0 = (_SEED + _P5 + 8) & _M64
    fmix = [
        "xor(x, x >> 33)",
        _mul("x", _P2),
        "xor(x, x >> 29)",
        _mul("x", _P3),
        "xor(x, x >> 32)",
    ]
    steps = [
        _mul("x", _P2),
        _rotl("x", 31),
        _mul("x", _P1),
        f"xor({_u(h0)}, x)",
        _rotl("x", 27),
        _mul("x", _P1),
        _add("x", _P4),
        *fmix,
        # second value: the INT 42, hashed with the running hash as seed
        _add("x", _P5 + 4),
        f"xor(x, {_u((_SEED * _P1) & _M64)})",
        _rotl("x", 23),
        _mul("x", _P2),
        _add("x", _P3),
        *fmix,
    ]
    return steps


def anchor_ctes(source: str = "kept_orders_undated") -> str:
    """CTEs ending in ``user_anchor(user_id, anchor)`` for the users of ``source``."""
    parts = [
        f"ah0 AS (SELECT DISTINCT user_id, CASE WHEN user_id < 0 THEN (user_id::HUGEINT + {1 << 64})::UBIGINT "
        f"ELSE user_id::UBIGINT END AS x FROM {source})"
    ]
    for i, expr in enumerate(_steps_hash_long_then_int(), start=1):
        parts.append(f"ah{i} AS (SELECT user_id, {expr} AS x FROM ah{i - 1})")
    last = len(parts) - 1
    parts.append(
        f"user_anchor AS (SELECT user_id, (((CASE WHEN x >= {1 << 63} THEN x::HUGEINT - {1 << 64} "
        f"ELSE x::HUGEINT END) % 90 + 90) % 90)::BIGINT AS anchor FROM ah{last})"
    )
    return ",\n".join(parts)


CLEAN_LAYER_CTES = (
    """
WITH
dep_flag AS (
  SELECT *, CASE WHEN department_id IS NULL THEN 'missing:department_id'
                 WHEN department IS NULL OR trim(department) = '' THEN 'missing:department' END AS r0
  FROM departments),
dep_ranked AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY department_id, r0 IS NULL ORDER BY department) > 1
                 THEN 'duplicate:department_id' ELSE r0 END AS reason
  FROM dep_flag),
clean_departments AS (SELECT department_id, trim(department) AS department_name FROM dep_ranked WHERE reason IS NULL),
ais_flag AS (
  SELECT *, CASE WHEN aisle_id IS NULL THEN 'missing:aisle_id'
                 WHEN aisle IS NULL OR trim(aisle) = '' THEN 'missing:aisle' END AS r0
  FROM aisles),
ais_ranked AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY aisle_id, r0 IS NULL ORDER BY aisle) > 1
                 THEN 'duplicate:aisle_id' ELSE r0 END AS reason
  FROM ais_flag),
clean_aisles AS (SELECT aisle_id, trim(aisle) AS aisle_name FROM ais_ranked WHERE reason IS NULL),
prod_flag AS (
  SELECT p.*, d.department_name, a.aisle_name,
    CASE WHEN p.product_id IS NULL THEN 'missing:product_id'
         WHEN p.product_name IS NULL OR trim(p.product_name) = '' THEN 'missing:product_name'
         WHEN p.aisle_id IS NULL THEN 'missing:aisle_id'
         WHEN p.department_id IS NULL THEN 'missing:department_id'
         WHEN d.department_id IS NULL THEN 'unknown_department'
         WHEN a.aisle_id IS NULL THEN 'unknown_aisle' END AS r0
  FROM products p
  LEFT JOIN clean_departments d ON p.department_id = d.department_id
  LEFT JOIN clean_aisles a ON p.aisle_id = a.aisle_id),
prod_ranked AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY product_id, r0 IS NULL
                      ORDER BY product_name, aisle_id, department_id) > 1
                 THEN 'duplicate:product_id' ELSE r0 END AS reason
  FROM prod_flag),
clean_products AS (
  SELECT product_id, trim(product_name) AS product_name, aisle_id, aisle_name, department_id, department_name
  FROM prod_ranked WHERE reason IS NULL),
ord_flag AS (
  SELECT *, lower(trim(eval_set)) AS split,
    CASE WHEN order_id IS NULL THEN 'missing:order_id'
         WHEN user_id IS NULL THEN 'missing:user_id'
         WHEN order_number IS NULL THEN 'missing:order_number'
         WHEN order_dow IS NULL THEN 'missing:order_dow'
         WHEN order_hour_of_day IS NULL THEN 'missing:order_hour_of_day'
         WHEN eval_set IS NULL THEN 'missing:eval_set'
         WHEN lower(trim(eval_set)) NOT IN ('prior', 'train', 'test') THEN 'invalid_eval_set'
         WHEN order_number < 1 THEN 'invalid_order_number'
         WHEN order_dow NOT BETWEEN 0 AND 6 THEN 'invalid_order_dow'
         WHEN order_hour_of_day NOT BETWEEN 0 AND 23 THEN 'invalid_order_hour'
         WHEN days_since_prior_order IS NOT NULL AND (isnan(days_since_prior_order)
              OR days_since_prior_order NOT BETWEEN 0 AND 30) THEN 'invalid_days_since_prior' END AS r0
  FROM shop_orders),
ord_ranked AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY order_id, r0 IS NULL
                      ORDER BY source_file NULLS FIRST, ingested_at NULLS FIRST, user_id NULLS FIRST,
                               eval_set NULLS FIRST, order_number NULLS FIRST, order_dow NULLS FIRST,
                               order_hour_of_day NULLS FIRST, days_since_prior_order NULLS FIRST) > 1
                 THEN 'duplicate:order_id' ELSE r0 END AS reason
  FROM ord_flag),
kept_orders_undated AS (
  SELECT order_id, user_id, split AS eval_set, order_number, order_dow, order_hour_of_day AS order_hour,
         days_since_prior_order AS days_since_prior
  FROM ord_ranked WHERE reason IS NULL),
"""
    + anchor_ctes("kept_orders_undated")
    + """,
ord_run AS (
  SELECT o.*, ua.anchor,
    sum(coalesce(o.days_since_prior, 0.0)) OVER (PARTITION BY o.user_id ORDER BY o.order_number, o.order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_gap,
    first(CASE WHEN o.order_number = 1 THEN o.order_dow END IGNORE NULLS) OVER (PARTITION BY o.user_id
        ORDER BY o.order_number, o.order_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_dow
  FROM kept_orders_undated o JOIN user_anchor ua ON o.user_id = ua.user_id),
kept_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour, days_since_prior,
    (DATE '2024-01-01' + trunc(anchor + coalesce((((first_dow - ((anchor + 1) % 7)) % 7) + 7) % 7, 0)
                               + run_gap)::INTEGER) AS est_order_date,
    (DATE '2024-01-01' + trunc(anchor + run_gap)::INTEGER) AS approx_date
  FROM ord_run),
line_union AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_split, source_file, ingested_at
  FROM order_lines_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS source_split, source_file, ingested_at
  FROM order_lines_train),
line_flag AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'missing:order_id'
                 WHEN product_id IS NULL THEN 'missing:product_id'
                 WHEN add_to_cart_order IS NULL THEN 'missing:add_to_cart_order'
                 WHEN reordered IS NULL THEN 'missing:reordered'
                 WHEN reordered NOT IN (0, 1) THEN 'invalid_reordered'
                 WHEN add_to_cart_order < 1 THEN 'invalid_add_to_cart_order' END AS r0
  FROM line_union),
line_dup AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY order_id, product_id, r0 IS NULL
                      ORDER BY source_file NULLS FIRST, ingested_at NULLS FIRST, source_split,
                               add_to_cart_order, reordered) > 1
                 THEN 'duplicate:order_line' ELSE r0 END AS r1
  FROM line_flag),
line_joined AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.source_split, l.source_file,
    o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour, o.days_since_prior, o.est_order_date,
    p.product_name, p.aisle_id, p.aisle_name, p.department_id, p.department_name,
    coalesce(l.r1, CASE WHEN o.order_id IS NULL THEN 'orphan:order_id'
                        WHEN p.product_id IS NULL THEN 'orphan:product_id' END) AS reason
  FROM line_dup l
  LEFT JOIN kept_orders o ON l.order_id = o.order_id
  LEFT JOIN clean_products p ON l.product_id = p.product_id),
clean_lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, source_split, user_id, eval_set, order_number,
         order_dow, order_hour, days_since_prior, est_order_date, product_name, aisle_id, aisle_name,
         department_id, department_name
  FROM line_joined WHERE reason IS NULL)
"""
)

CLEAN_DEPARTMENTS_SQL = CLEAN_LAYER_CTES + "SELECT * FROM clean_departments"
CLEAN_AISLES_SQL = CLEAN_LAYER_CTES + "SELECT * FROM clean_aisles"
CLEAN_PRODUCTS_SQL = CLEAN_LAYER_CTES + "SELECT * FROM clean_products"
CLEAN_ORDERS_SQL = CLEAN_LAYER_CTES + (
    "SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour, days_since_prior, est_order_date "
    "FROM kept_orders"
)
ESTIMATED_ORDER_DATES_SQL = CLEAN_LAYER_CTES + "SELECT order_id, user_id, est_order_date FROM kept_orders"
RANDOM_ANCHOR_ORDER_DATES_SQL = CLEAN_LAYER_CTES + (
    "SELECT order_id, user_id, order_number, approx_date FROM kept_orders"
)
CLEAN_ORDER_LINES_SQL = CLEAN_LAYER_CTES + "SELECT * FROM clean_lines"
ORDER_LINES_UNION_SQL = CLEAN_LAYER_CTES + (
    "SELECT order_id, product_id, add_to_cart_order, reordered, source_split, source_file, ingested_at "
    "FROM line_union"
)
