"""Building blocks of the DuckDB statements. They favour plainness over speed and share no code with the queries."""

LINE_COLUMNS = (
    "order_id, customer_id, created, product_id, quantity, unit_price, market"
)
SEGMENT_COLUMNS = "recency, recency_cluster, frequency, frequency_cluster, revenue, revenue_cluster, overall_score, segment"

SALES = """(
    SELECT *, (year(created) * 100 + month(created))::INT AS year_month,
           (quantity::DECIMAL(20,3) * unit_price)::DECIMAL(27,7) AS line_revenue
    FROM order_lines WHERE product_id IS NOT NULL AND quantity > 0)"""

REVENUE = "coalesce(sum(line_revenue), 0)::DECIMAL(38,7)"
IN_FEATURE_PERIOD = "created >= DATE '2018-03-01' AND created < DATE '2018-06-01'"
IN_LABEL_PERIOD = "created >= DATE '2018-06-01' AND created < DATE '2018-12-01'"


def statistics(value: str) -> str:
    """Aggregate to the mean, the spread, the extremes and the quartiles."""
    return f"""avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min_value,
        quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
        quantile_cont({value}, 0.75) AS q3, max({value}) AS max_value"""


def upper_fence_sql(value: str) -> str:
    """Aggregate to the cap for outliers."""
    q1 = f"quantile_cont({value}::DOUBLE, 0.25)"
    q3 = f"quantile_cont({value}::DOUBLE, 0.75)"
    return f"{q3} + 1.5 * ({q3} - {q1})"


def measures(key: str = "customer_id", where: str = "true", group: str = "0") -> str:
    """Select ``grp``, ``entity`` and the three measures."""
    return f"""(
        SELECT *, (epoch_us(max(last_purchase) OVER (PARTITION BY grp)) - epoch_us(last_purchase))
                  // 86400000000 AS recency
        FROM (SELECT {group} AS grp, {key} AS entity, max(created) AS last_purchase, count(created) AS frequency,
                     count(DISTINCT order_id) FILTER (created IS NOT NULL) AS orders, {REVENUE} AS revenue
              FROM {SALES} WHERE {key} IS NOT NULL AND {group} IS NOT NULL AND {where} GROUP BY grp, entity)
        WHERE last_purchase IS NOT NULL)"""


def centres(
    name: str,
    table: str,
    columns: tuple[str, ...] = ("recency", "frequency", "revenue"),
    k: int = 4,
) -> str:
    """Define ``name``: each cluster's figures and the range, ``above`` to ``up_to``, that is nearest to it.

    The recursion carries one row per centre, and runs one of Lloyd's iterations over all values per step.
    """
    stacked = " UNION ALL ".join(
        f"SELECT grp, '{c}' AS measure, {c}::DOUBLE AS v FROM {table}" for c in columns
    )
    neighbours = "OVER (PARTITION BY grp, measure ORDER BY centre)"
    ranges = f"""SELECT *, coalesce((lag(centre) {neighbours} + centre) / 2, '-inf') AS above,
        coalesce((centre + lead(centre) {neighbours}) / 2, 'inf') AS up_to FROM"""
    members = f"{name}_values x ON x.grp = c.grp AND x.measure = c.measure AND v > above AND v <= up_to"
    return f"""
    {name}_values AS MATERIALIZED ({stacked}),
    {name}_steps AS (
        SELECT grp, measure, 0 AS step, true AS moved, unnest(start) AS centre
        FROM (SELECT grp, measure, if(count(*) <= {k}, list(v),
                     quantile_cont(v, {[(2 * i + 1) / (2 * k) for i in range(k)]}::DOUBLE[])) AS start
              FROM (SELECT DISTINCT * FROM {name}_values) GROUP BY grp, measure)
        UNION ALL
        SELECT grp, measure, step + 1, bool_or(mean <> centre) OVER (PARTITION BY grp, measure), mean
        FROM (SELECT c.grp, c.measure, step, centre,
                     coalesce(sum(v::DECIMAL(38,10))::DOUBLE / nullif(count(v), 0), centre) AS mean
              FROM ({ranges} {name}_steps WHERE moved AND step < 300) c LEFT JOIN {members}
              GROUP BY c.grp, c.measure, step, centre)),
    {name}_last AS (SELECT * FROM {name}_steps QUALIFY step = max(step) OVER (PARTITION BY grp, measure)),
    {name} AS MATERIALIZED ({ranges} (
        SELECT c.grp, c.measure, centre, count(*) AS members, min(v) AS min_value, max(v) AS max_value,
               (row_number() OVER (PARTITION BY c.grp, c.measure
                                   ORDER BY if(c.measure = 'recency', -centre, centre)) - 1)::INT AS cluster_id
        FROM ({ranges} {name}_last) c JOIN {members} GROUP BY c.grp, c.measure, centre))"""


def cluster_lookup_sql(measure: str, centres_name: str = "centres") -> str:
    """Look up the cluster of a measure of the row ``t``."""
    return f"""(SELECT cluster_id FROM {centres_name} c WHERE c.grp = t.grp AND c.measure = '{measure}'
        AND t.{measure}::DOUBLE > above AND t.{measure}::DOUBLE <= up_to)"""


def scoring_sql(table: str, mid: int = 2, high: int = 4) -> str:
    """Add the clusters, the overall score and the segment that ``centres`` imply."""
    return f"""(
        SELECT *, recency_cluster + frequency_cluster + revenue_cluster AS overall_score,
               CASE WHEN overall_score > {high} THEN 'High-Value' WHEN overall_score > {mid} THEN 'Mid-Value'
                    ELSE 'Low-Value' END AS segment
        FROM (SELECT *, {cluster_lookup_sql("recency")} AS recency_cluster, {cluster_lookup_sql("frequency")} AS frequency_cluster,
                     {cluster_lookup_sql("revenue")} AS revenue_cluster FROM {table} t))"""


def segments_cte(
    key: str = "customer_id", where: str = "true", group: str = "0"
) -> str:
    """Open a statement that defines ``measures``, ``centres`` and ``segments``."""
    return f"""WITH RECURSIVE measures AS MATERIALIZED {measures(key, where, group)},
    {centres("centres", "measures")},
    segments AS {scoring_sql("measures")}"""


def training_cte(
    key: str = "customer_id",
    where: str = "true",
    features: str = IN_FEATURE_PERIOD,
    group: str = "0",
) -> str:
    """Open a statement that also defines ``training``."""
    return f"""{segments_cte(key, f"{where} AND {features}", group)},
    earned AS {measures(key, f"{where} AND {IN_LABEL_PERIOD}", group)},
    caps AS (SELECT grp, {upper_fence_sql("revenue")} AS cap FROM earned GROUP BY grp),
    labelled AS MATERIALIZED (
        SELECT s.*, (list_position(['Low-Value', 'Mid-Value', 'High-Value'], segment) - 1)::INT AS segment_code,
               if(e.revenue IS NULL, 0, least(e.revenue::DOUBLE, cap)) AS ltv_revenue
        FROM segments s LEFT JOIN earned e USING (grp, entity) LEFT JOIN caps USING (grp)),
    {centres("tiers", "labelled", ("ltv_revenue",), 3)},
    training AS MATERIALIZED (SELECT *, {cluster_lookup_sql("ltv_revenue", "tiers")} AS ltv_cluster FROM labelled t)"""


def reclustering_sql(
    clusters: tuple[int, int, int], mid: int, high: int, tiers: int
) -> str:
    """Score the rows of ``training`` again, with other numbers of clusters, thresholds and number of tiers."""
    ks = dict(
        zip(
            ("recency", "frequency", "revenue", "ltv_revenue"),
            (*clusters, tiers),
            strict=True,
        )
    )
    fits = ",".join(
        centres(f"{measure}_fit", "training", (measure,), k)
        for measure, k in ks.items()
    )
    return f"""(WITH RECURSIVE {fits},
    centres AS ({" UNION ALL ".join(f"FROM {measure}_fit" for measure in ks)})
    SELECT *, (overall_score > {mid})::INT + (overall_score > {high})::INT AS segment_code,
           {cluster_lookup_sql("ltv_revenue")} AS ltv_cluster
    FROM {scoring_sql(f"(SELECT grp, entity, {', '.join(ks)} FROM training)", mid, high)} t)"""
