"""Plans for antenna traffic and device mobility reports."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import antennas, mobility
from cellmeter.plans.shared_sql import ARCHIVED_CTE
from cellmeter.sources.dataset import Dataset

_TRAFFIC = f"""{ARCHIVED_CTE},
traffic AS (
    SELECT antenna_id, id, "timestamp", "timestamp"::DATE AS day, bytes FROM archived
    WHERE antenna_id IS NOT NULL AND "timestamp" IS NOT NULL AND bytes > 0
)"""

_HANDOVERS = f"""{ARCHIVED_CTE},
sightings AS (
    SELECT DISTINCT id, "timestamp" AS seen, antenna_id FROM archived
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND antenna_id IS NOT NULL
),
moves AS (
    SELECT id, seen, lag(antenna_id) OVER route AS from_antenna, antenna_id AS to_antenna,
           lead(antenna_id) OVER route = lag(antenna_id) OVER route
               AND lead(seen) OVER route <= seen + INTERVAL 300 SECOND AS bounced
    FROM sightings WINDOW route AS (PARTITION BY id ORDER BY seen, antenna_id)
    QUALIFY from_antenna <> to_antenna AND seen <= lag(seen) OVER route + INTERVAL 300 SECOND
)"""


def top_devices_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three devices by usage per antenna and day, with a contact email."""
    dataset = Dataset(spark, data_dir)
    return antennas.get_top_devices(dataset.messages(), dataset.users())


TOP_DEVICES_PER_ANTENNA_SQL = f"""
WITH {_TRAFFIC},
totals AS (
    SELECT day, antenna_id, id, sum(bytes)::BIGINT AS bytes
    FROM traffic WHERE id IS NOT NULL GROUP BY ALL
)
SELECT day, antenna_id,
       row_number() OVER (PARTITION BY day, antenna_id ORDER BY bytes DESC, id)::INT AS rank,
       id, email, bytes, bytes / sum(bytes) OVER (PARTITION BY day, antenna_id) AS share
FROM totals LEFT JOIN (SELECT id, min(email) AS email FROM user_metadata GROUP BY id) USING (id)
QUALIFY rank <= 3"""


def antenna_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the busy hour and the peak and p95 five-minute load per antenna and day."""
    return antennas.compute_daily_load(Dataset(spark, data_dir).messages())


ANTENNA_DAILY_LOAD_SQL = f"""
WITH {_TRAFFIC},
grid AS (SELECT DISTINCT antenna_id, day FROM traffic),
windows AS (
    SELECT antenna_id, day, number, sum(bytes)::BIGINT AS bytes
    FROM (SELECT antenna_id, day, hour("timestamp") * 12 + minute("timestamp") // 5 AS number, bytes
          FROM traffic
          UNION ALL
          SELECT antenna_id, day, unnest(range(288)), 0 FROM grid)
    GROUP BY ALL
),
hours AS (
    SELECT *, sum(bytes) OVER (PARTITION BY antenna_id, day, number // 12) AS of_hour FROM windows
)
SELECT antenna_id, day, sum(bytes)::BIGINT AS bytes,
       first(number // 12 ORDER BY of_hour DESC, number)::INT AS busy_hour,
       max(of_hour)::BIGINT AS busy_hour_bytes, max(bytes) AS peak_window_bytes,
       list_sort(list(bytes))[274] AS p95_window_bytes
FROM hours GROUP BY antenna_id, day"""


def antenna_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently attached devices per antenna."""
    return antennas.compute_peak_concurrency(Dataset(spark, data_dir).messages())


ANTENNA_PEAK_CONCURRENCY_SQL = f"""
WITH {_HANDOVERS},
stays AS (
    SELECT antenna_id, seen, least(
        seen + INTERVAL 300 SECOND, lead(seen) OVER (PARTITION BY antenna_id, id ORDER BY seen)
    ) AS gone
    FROM sightings
),
levels AS (
    SELECT antenna_id, seen, sum(change) OVER (PARTITION BY antenna_id ORDER BY seen) AS attached
    FROM (SELECT antenna_id, seen, 1 AS change FROM stays
          UNION ALL SELECT antenna_id, gone, -1 FROM stays)
),
users AS (SELECT antenna_id, count(DISTINCT id) AS devices FROM sightings GROUP BY ALL)
SELECT antenna_id, max(attached)::BIGINT AS peak_devices,
       first(seen ORDER BY attached DESC, seen) AS peak_at, devices
FROM levels JOIN users USING (antenna_id) GROUP BY antenna_id, devices"""


def antenna_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect antenna outages and count the recently active devices that switched antennas."""
    return antennas.compute_outage_impact(Dataset(spark, data_dir).messages())


ANTENNA_OUTAGE_IMPACT_SQL = f"""
WITH {ARCHIVED_CTE},
heard AS (
    SELECT antenna_id, id, "timestamp" AS seen FROM archived
    WHERE antenna_id IS NOT NULL AND "timestamp" IS NOT NULL
),
silences AS (
    SELECT antenna_id, seen AS silent_from,
           lead(seen) OVER (PARTITION BY antenna_id ORDER BY seen) AS silent_to
    FROM heard QUALIFY silent_to > silent_from + INTERVAL 2 HOUR
),
recent AS (
    SELECT DISTINCT silences.*, id FROM silences JOIN heard USING (antenna_id)
    WHERE seen > silent_from - INTERVAL 1 HOUR AND seen <= silent_from
)
SELECT antenna_id, silent_from, silent_to, count(id) AS recent_devices,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM heard
           WHERE heard.id = recent.id AND heard.antenna_id <> recent.antenna_id
             AND seen > silent_from AND seen < silent_to)) AS moved_devices
FROM recent GROUP BY antenna_id, silent_from, silent_to"""


def antenna_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which an antenna's traffic is far above its median for that hour of day."""
    return antennas.detect_traffic_surges(Dataset(spark, data_dir).messages())


ANTENNA_TRAFFIC_ANOMALIES_SQL = f"""
WITH {_TRAFFIC},
totals AS (
    SELECT antenna_id, date_trunc('hour', "timestamp") AS "timestamp", sum(bytes)::BIGINT AS bytes
    FROM traffic GROUP BY ALL
),
centred AS (
    SELECT *, median(bytes::DOUBLE) OVER peers AS median_bytes
    FROM totals WINDOW peers AS (PARTITION BY antenna_id, hour("timestamp"))
    QUALIFY count(*) OVER peers >= 7
)
SELECT *, median(abs(bytes - median_bytes)) OVER (PARTITION BY antenna_id, hour("timestamp"))
          AS mad_bytes
FROM centred QUALIFY mad_bytes > 0 AND bytes - median_bytes > 25 * mad_bytes"""


def antenna_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and ping-pong handovers per source and target antenna."""
    return mobility.count_handovers(Dataset(spark, data_dir).messages())


ANTENNA_HANDOVERS_SQL = f"""
WITH {_HANDOVERS}
SELECT from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS devices,
       count(*) FILTER (bounced) AS bounces
FROM moves GROUP BY ALL"""


def cloned_device_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device IDs with repeated handovers between antennas no other device moves between."""
    return mobility.find_suspected_clones(Dataset(spark, data_dir).messages())


CLONED_DEVICE_SUSPECTS_SQL = f"""
WITH {_HANDOVERS}
SELECT least(from_antenna, to_antenna) AS antenna_a,
       greatest(from_antenna, to_antenna) AS antenna_b,
       any_value(id) AS id, count(*) AS handovers, min(seen) AS first_at, max(seen) AS last_at
FROM moves GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT moves.id) = 1"""


def antenna_commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per pair of home antenna and working-hours antenna."""
    return mobility.compute_commuter_flows(Dataset(spark, data_dir).messages())


ANTENNA_COMMUTER_FLOWS_SQL = f"""
WITH {_HANDOVERS},
presence AS (
    SELECT id, antenna_id, hour(seen) BETWEEN 8 AND 17 AS by_day,
           count(DISTINCT date_trunc('hour', seen)) AS hours
    FROM sightings GROUP BY ALL
),
places AS (
    SELECT * FROM presence
    QUALIFY row_number() OVER (PARTITION BY id, by_day ORDER BY hours DESC, antenna_id) = 1
)
SELECT home.antenna_id AS home_antenna, away.antenna_id AS day_antenna, count(*) AS devices
FROM places AS home JOIN places AS away USING (id) WHERE away.by_day AND NOT home.by_day
GROUP BY ALL"""


def antenna_coverage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the handover graph, with hop counts from each hub."""
    return mobility.find_coverage_components(Dataset(spark, data_dir).messages())


ANTENNA_COVERAGE_ISLANDS_SQL = f"""
WITH RECURSIVE {_HANDOVERS},
links AS (
    SELECT a, b FROM (SELECT id, from_antenna AS a, to_antenna AS b FROM moves
                      UNION SELECT id, to_antenna, from_antenna FROM moves)
    GROUP BY a, b HAVING count(*) >= 2
),
degrees AS (
    SELECT antenna_id, count(b) AS neighbours
    FROM (SELECT DISTINCT antenna_id FROM sightings) LEFT JOIN links ON a = antenna_id GROUP BY ALL
),
paths(origin, goal, hops) USING KEY (origin, goal) AS (
    SELECT antenna_id, antenna_id, 0 FROM degrees
    UNION ALL
    SELECT DISTINCT origin, b, hops + 1 FROM paths JOIN links ON a = goal
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths AS known WHERE known.origin = paths.origin AND known.goal = b)
)
SELECT own.antenna_id, own.neighbours, first(goal ORDER BY far.neighbours DESC, goal) AS hub,
       count(*) AS island_size, first(hops ORDER BY far.neighbours DESC, goal) AS hops
FROM degrees AS own JOIN paths ON origin = own.antenna_id
     JOIN degrees AS far ON goal = far.antenna_id
GROUP BY own.antenna_id, own.neighbours"""


def antenna_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank antennas by their PageRank in the handover graph."""
    return mobility.compute_antenna_pagerank(Dataset(spark, data_dir).messages())


def antenna_tracking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group antennas into tracking areas of at most twelve, keeping most handovers intra-area."""
    return mobility.assign_tracking_areas(Dataset(spark, data_dir).messages())
