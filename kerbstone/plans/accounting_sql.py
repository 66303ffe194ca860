"""DuckDB reference SQL for the exact totals and arithmetic queries."""

from kerbstone.plans.vehicles_sql import SENSOR_READINGS_WIDE

INTEGER_SUMS = """
SELECT count(n) AS value_count, coalesce(sum(n), 0)::DECIMAL(38, 0) AS total,
       count(*) FILTER (n % 2 = 0) AS even_count,
       coalesce(sum(n * n) FILTER (n % 2 = 0), 0)::DECIMAL(38, 0) AS even_square_sum
FROM (SELECT l_linenumber::HUGEINT AS n FROM lineitem)"""

EXACT_MONEY_TOTALS = """
SELECT l_returnflag, l_linestatus, count(*) AS line_count, sum(price)::DECIMAL(38, 2) AS gross,
       sum(price * (1 - discount))::DECIMAL(38, 4) AS net
FROM (SELECT *, l_extendedprice::VARCHAR::DECIMAL(20, 2) AS price,
             l_discount::VARCHAR::DECIMAL(3, 2) AS discount
      FROM lineitem WHERE abs(l_extendedprice) < 1e15 AND l_discount BETWEEN 0 AND 1)
GROUP BY l_returnflag, l_linestatus"""

ARITHMETIC_BY_SYMBOL = f"""
SELECT vehicle_id, ts, unnest(['+', '-', '*', '/']) AS symbol,
       unnest([speed + acceleration, speed - acceleration, speed * acceleration,
               speed / nullif(acceleration, 0)]) AS result
FROM ({SENSOR_READINGS_WIDE})"""

BIT_OPERATIONS = """
SELECT member_id, (((age::BIGINT * 2 + 2147483648) & 4294967295) - 2147483648)::INT AS shift_left,
       floor(age / 2)::INT AS shift_right,
       ((age::BIGINT & 4294967295) // 2)::INT AS shift_right_unsigned,
       age & 1 AS and_one, age | 1 AS or_one, xor(age, 1) AS xor_one, ~age AS inverted
FROM team_members"""
