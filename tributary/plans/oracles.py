"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a plain, unoptimised statement of a query's result over
the input tables registered as views under their own names. They are
written for clarity, not speed (cross products and recursive walks are
fine at test sizes), and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

PERIOD = "DATE '2007-07-31' AND DATE '2018-06-30'"

# Shared building blocks of the flow chain.
FLOW_CTES = f"""
cls AS (
  SELECT dataset_id, CASE WHEN ctype_id = 1 THEN 'recorder' ELSE 'manual' END AS kind
  FROM dataset_types
  WHERE feature_id = 1 AND mtype_id = 2 AND data_code_id = 1 AND ctype_id IN (1, 2)
),
rds AS (
  SELECT site, dataset_id, from_date, to_date FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.site ORDER BY s.to_date DESC, s.dataset_id) AS rn
    FROM series_summary s JOIN cls c ON c.dataset_id = s.dataset_id AND c.kind = 'recorder'
    WHERE s.from_date <= DATE '2007-07-31' AND s.to_date >= DATE '2018-06-30'
  ) WHERE rn = 1
),
req AS (
  SELECT DISTINCT t.site, s.x, s.y
  FROM (SELECT regexp_replace(site, '^\\s+|\\s+$', '', 'g') AS site FROM site_list) t
  JOIN sites s ON s.site = t.site
  WHERE t.site <> ''
),
split AS (
  SELECT r.site, CASE WHEN d.site IS NOT NULL THEN 'recorded' ELSE 'gauged' END AS role
  FROM req r LEFT JOIN rds d ON d.site = r.site
),
scan_keys AS (
  SELECT site, dataset_id, 'recorder' AS kind FROM rds
  UNION ALL
  SELECT s.site, c.dataset_id, 'manual' FROM split s, cls c WHERE s.role = 'gauged' AND c.kind = 'manual'
),
scan_vals AS (
  SELECT DISTINCT v.site, v.dataset_id, v.date, v.value
  FROM daily_values v JOIN scan_keys k ON k.site = v.site AND k.dataset_id = v.dataset_id
  WHERE v.value IS NOT NULL AND NOT isnan(v.value) AND v.date BETWEEN {PERIOD}
),
scan AS (
  SELECT v.site, v.dataset_id, v.date, avg(v.value) AS value, any_value(k.kind) AS kind
  FROM scan_vals v JOIN scan_keys k ON k.site = v.site AND k.dataset_id = v.dataset_id
  GROUP BY v.site, v.dataset_id, v.date
),
rec AS (SELECT site, date, value FROM scan WHERE kind = 'recorder'),
axis AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS idx FROM (SELECT DISTINCT date FROM rec)),
grid AS (
  SELECT s.site, a.date, a.idx, r.value
  FROM (SELECT DISTINCT site FROM rec) s CROSS JOIN axis a
  LEFT JOIN rec r ON r.site = s.site AND r.date = a.date
),
marked AS (
  SELECT *,
    max(CASE WHEN value IS NOT NULL THEN idx END) OVER (
      PARTITION BY site ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pi,
    min(CASE WHEN value IS NOT NULL THEN idx END) OVER (
      PARTITION BY site ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ni
  FROM grid
),
filled AS (
  SELECT m.site, m.date,
    CASE WHEN m.value IS NOT NULL THEN m.value
         WHEN m.pi IS NULL OR m.idx - m.pi > 10 THEN NULL
         WHEN m.ni IS NULL THEN p.value
         ELSE p.value + (n.value - p.value) * datediff('day', p.date, m.date) / datediff('day', p.date, n.date)
    END AS flow,
    (m.value IS NULL AND m.pi IS NOT NULL AND m.idx - m.pi <= 10) AS filled
  FROM marked m
  LEFT JOIN grid p ON p.site = m.site AND p.idx = m.pi
  LEFT JOIN grid n ON n.site = m.site AND n.idx = m.ni
),
rflows AS (
  SELECT * FROM filled WHERE site IN (SELECT site FROM filled GROUP BY site HAVING count(flow) = count(*))
),
in_range AS (
  SELECT g.site, r.site AS recorder, sqrt((gs.x - rs.x) ^ 2 + (gs.y - rs.y) ^ 2) AS distance
  FROM split g JOIN sites gs ON gs.site = g.site
  CROSS JOIN (SELECT DISTINCT site FROM rflows) r JOIN sites rs ON rs.site = r.site
  WHERE g.role = 'gauged' AND gs.x IS NOT NULL AND gs.y IS NOT NULL AND rs.x IS NOT NULL AND rs.y IS NOT NULL
    AND sqrt((gs.x - rs.x) ^ 2 + (gs.y - rs.y) ^ 2) <= 50000
),
pairs AS (
  SELECT i.site, i.recorder, g.date, g.gauged, f.flow AS recorded
  FROM in_range i
  JOIN (SELECT site, date, avg(value) AS gauged FROM scan WHERE kind = 'manual' GROUP BY site, date) g ON g.site = i.site
  JOIN rflows f ON f.site = i.recorder AND f.date = g.date
  WHERE g.gauged > 0 AND f.flow > 0
)
"""

CLASSIFY_DATASETS = f"WITH {FLOW_CTES} SELECT * FROM cls"
RECORDER_DATASETS = f"WITH {FLOW_CTES} SELECT * FROM rds"
REQUESTED_SITES = f"WITH {FLOW_CTES} SELECT * FROM req"
SPLIT_SITES = f"WITH {FLOW_CTES} SELECT * FROM split"
SERIES_SCAN = f"WITH {FLOW_CTES} SELECT site, dataset_id, date, value, kind FROM scan"
FILL_GAPS = f"WITH {FLOW_CTES} SELECT site, date, flow, filled FROM filled"
RECORDER_FLOWS = f"WITH {FLOW_CTES} SELECT site, date, flow, filled FROM rflows"
RECORDERS_IN_RANGE = f"WITH {FLOW_CTES} SELECT * FROM in_range"
PAIR_GAUGINGS = f"WITH {FLOW_CTES} SELECT * FROM pairs"
FIT_ONE_SELECT = """
SELECT site, recorder, n, intercept, slope, r2,
       CASE WHEN r2 >= 1 THEN 'Infinity'::DOUBLE ELSE r2 / ((1 - r2) / (n - 2)) END AS f
FROM (
  SELECT site, recorder, count(*) AS n,
         regr_intercept(ln(gauged), ln(recorded)) AS intercept,
         regr_slope(ln(gauged), ln(recorded)) AS slope,
         CASE WHEN var_pop(ln(gauged)) = 0 THEN 1.0
              ELSE covar_pop(ln(gauged), ln(recorded)) ^ 2 / (var_pop(ln(gauged)) * var_pop(ln(recorded))) END AS r2,
         var_pop(ln(recorded)) AS vx
  FROM pairs GROUP BY site, recorder
) WHERE n >= 8 AND vx > 0
"""
FIT_ONE_RECORDER = f"WITH {FLOW_CTES} {FIT_ONE_SELECT}"

CONSENT_STATUS_LIST = (
    "('Issued - Active', 'Terminated - Surrendered', 'Terminated - Expired', "
    "'Terminated - Replaced', 'Terminated - Cancelled')"
)
CONSENTED_WAPS = f"SELECT DISTINCT wap FROM consents WHERE status IN {CONSENT_STATUS_LIST}"

NETWORK_CHECK = """
WITH RECURSIVE walk(start, cur, steps, visited) AS (
  SELECT reach_id, reach_id, 0, [reach_id] FROM reaches
  UNION ALL
  SELECT w.start, r.downstream_id, w.steps + 1, list_append(w.visited, r.downstream_id)
  FROM walk w JOIN reaches r ON r.reach_id = w.cur
  WHERE r.downstream_id IS NOT NULL AND NOT list_contains(w.visited, r.downstream_id)
),
last AS (SELECT start, arg_max(cur, steps) AS cur FROM walk GROUP BY start)
SELECT l.start AS reach_id, CASE WHEN r.reach_id IS NULL THEN 'dangling' ELSE 'cycle' END AS reason
FROM last l LEFT JOIN reaches r ON r.reach_id = l.cur
WHERE r.reach_id IS NULL OR r.downstream_id IS NOT NULL
"""

CATALOGUE_CHECK = """
WITH stored AS (
  SELECT site, dataset_id,
         min(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN date END) AS stored_from,
         max(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN date END) AS stored_to
  FROM daily_values GROUP BY site, dataset_id
),
cat AS (SELECT DISTINCT site, dataset_id, from_date, to_date FROM series_summary)
SELECT coalesce(c.site, s.site) AS site, coalesce(c.dataset_id, s.dataset_id) AS dataset_id,
       c.from_date, c.to_date, s.stored_from, s.stored_to,
       CASE WHEN c.site IS NULL THEN 'not_catalogued'
            WHEN s.stored_from IS NULL THEN 'no_values'
            WHEN c.from_date <> s.stored_from OR c.to_date <> s.stored_to THEN 'stale'
            ELSE 'ok' END AS issue
FROM cat c FULL OUTER JOIN stored s ON s.site = c.site AND s.dataset_id = c.dataset_id
"""

LOAD_CONSENTS = """
SELECT DISTINCT * FROM consents
WHERE from_month BETWEEN 1 AND 12 AND to_month BETWEEN 1 AND 12
  AND NOT (to_date IS NOT NULL AND to_date < from_date)
"""

INGEST_DAILY_VALUES = """
SELECT DISTINCT site, dataset_id, date, value, year(date) AS year FROM daily_values
WHERE value IS NOT NULL AND NOT isnan(value) AND dataset_id IN (SELECT dataset_id FROM dataset_types)
"""

METER_CTES = """
versions AS (
  SELECT meter_id, reading_time, wap, volume, loaded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY meter_id, reading_time ORDER BY loaded_at DESC, volume DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM meter_readings)
  ) WHERE rn = 1
),
current_readings AS (SELECT * FROM versions WHERE volume IS NOT NULL AND NOT isnan(volume) AND volume >= 0),
mmu AS (
  SELECT wap, last_day(CAST(reading_time - INTERVAL 1 HOUR AS DATE)) AS month,
         sum(volume) AS volume, count(*) AS readings
  FROM current_readings GROUP BY ALL
)
"""
INGEST_METER_READINGS = f"WITH {METER_CTES} SELECT meter_id, reading_time, wap, volume, loaded_at FROM current_readings"
METER_MONTHLY_USAGE = f"WITH {METER_CTES} SELECT * FROM mmu"

USAGE_CTES = f"""
{METER_CTES},
crows AS (SELECT DISTINCT * FROM consents),
nwaps AS (SELECT consent_id, count(DISTINCT wap) AS n FROM crows GROUP BY consent_id),
shares AS (
  SELECT c.*, coalesce(c.water_use, 'other') AS use, c.daily_volume / w.n AS share
  FROM crows c JOIN nwaps w USING (consent_id)
  WHERE c.daily_volume IS NOT NULL AND NOT isnan(c.daily_volume)
),
days AS (
  SELECT s.wap, s.use, s.consent_id, s.share, CAST(d.day AS DATE) AS day
  FROM shares s,
       generate_series(greatest(s.from_date, DATE '2007-07-01')::TIMESTAMP,
                       least(coalesce(s.to_date, DATE '2018-06-30'), DATE '2018-06-30')::TIMESTAMP,
                       INTERVAL 1 DAY) AS d(day)
  WHERE CASE WHEN s.from_month <= s.to_month
             THEN month(d.day) BETWEEN s.from_month AND s.to_month
             ELSE month(d.day) >= s.from_month OR month(d.day) <= s.to_month END
),
fr AS (
  SELECT consent_id, date, min(allowed_fraction) AS f FROM restrictions
  WHERE allowed_fraction IS NOT NULL GROUP BY consent_id, date
),
alloc AS (
  SELECT d.wap, d.use AS water_use, last_day(d.day) AS month,
         sum(d.share) AS allo, sum(d.share * coalesce(fr.f, 1.0)) AS restr_allo
  FROM days d LEFT JOIN fr ON fr.consent_id = d.consent_id AND fr.date = d.day
  GROUP BY ALL HAVING sum(d.share) > 0
),
mau AS (
  SELECT a.wap, a.water_use, a.month, a.allo, a.restr_allo,
         m.volume * a.allo / sum(a.allo) OVER (PARTITION BY a.wap, a.month) AS usage
  FROM alloc a LEFT JOIN mmu m ON m.wap = a.wap AND m.month = a.month
),
wyt0 AS (
  SELECT wap, water_use AS source_use,
         CASE WHEN water_use IN ('industrial', 'municipal') THEN 'other' ELSE water_use END AS water_use,
         month, year(month + INTERVAL 6 MONTH) AS water_year, restr_allo, usage
  FROM mau WHERE restr_allo > 0
),
wyt AS (
  SELECT *, sum(restr_allo) OVER (PARTITION BY wap, water_use, water_year) AS restr_allo_yr,
         coalesce(sum(usage) OVER (PARTITION BY wap, water_use, water_year), 0) AS usage_yr
  FROM wyt0
),
ratios AS (
  SELECT w.wap, w.source_use, w.water_use, w.month, s.zone_group, s.zone, month(w.month) AS mon,
         w.restr_allo, w.usage, w.usage / w.restr_allo AS mon_ratio,
         CASE WHEN w.restr_allo_yr <> 0 THEN w.usage_yr / w.restr_allo_yr END AS yr_ratio,
         coalesce(w.usage_yr / w.restr_allo_yr BETWEEN 0.04 AND 2 AND w.usage / w.restr_allo >= 0.001, false) AS trusted
  FROM wyt w JOIN sites s ON s.site = w.wap
),
rz AS (SELECT zone_group, zone, water_use, mon, avg(mon_ratio) AS r FROM ratios WHERE trusted GROUP BY ALL),
rg AS (SELECT zone_group, water_use, mon, avg(mon_ratio) AS r FROM ratios WHERE trusted GROUP BY ALL),
ro AS (SELECT water_use, mon, avg(mon_ratio) AS r FROM ratios WHERE trusted GROUP BY ALL),
peers AS (
  SELECT k.zone_group, k.zone, k.water_use, k.mon, coalesce(rz.r, rg.r, ro.r) AS ratio,
         CASE WHEN rz.r IS NOT NULL THEN 'zone' WHEN rg.r IS NOT NULL THEN 'group'
              WHEN ro.r IS NOT NULL THEN 'overall' END AS level
  FROM (SELECT DISTINCT zone_group, zone, water_use, mon FROM ratios
        WHERE zone_group IS NOT NULL AND zone IS NOT NULL) k
  LEFT JOIN rz ON rz.zone_group = k.zone_group AND rz.zone = k.zone AND rz.water_use = k.water_use AND rz.mon = k.mon
  LEFT JOIN rg ON rg.zone_group = k.zone_group AND rg.water_use = k.water_use AND rg.mon = k.mon
  LEFT JOIN ro ON ro.water_use = k.water_use AND ro.mon = k.mon
),
imputed AS (
  SELECT r.wap, r.source_use, r.water_use, r.month, r.zone_group, r.zone, r.restr_allo, r.usage, r.trusted,
         p.ratio,
         CASE WHEN r.trusted THEN r.usage ELSE r.restr_allo * p.ratio END AS usage_filled,
         CASE WHEN r.trusted THEN 'meter' WHEN p.ratio IS NULL THEN 'none' ELSE p.level END AS source
  FROM ratios r LEFT JOIN peers p
    ON p.zone_group = r.zone_group AND p.zone = r.zone AND p.water_use = r.water_use AND p.mon = r.mon
)
"""
MONTHLY_ALLOCATION_USAGE = f"WITH {USAGE_CTES} SELECT * FROM mau"
WATER_YEAR_TOTALS = f"WITH {USAGE_CTES} SELECT * FROM wyt"
USAGE_RATIOS = f"WITH {USAGE_CTES} SELECT * FROM ratios"
PEER_RATIOS = f"WITH {USAGE_CTES} SELECT * FROM peers"
IMPUTE_USAGE = f"WITH {USAGE_CTES} SELECT * FROM imputed"
MONTHLY_USAGE_RATE = f"""WITH {USAGE_CTES}
SELECT wap, month, coalesce(sum(usage_filled), 0) / (day(last_day(month)) * 86400) AS usage_rate
FROM imputed GROUP BY wap, month
"""
# Each WAP's trusted ratios beside those of all other WAPs.
USAGE_FILL_VALIDATION = f"""WITH {USAGE_CTES},
own AS (
  SELECT wap, zone_group, zone, water_use, mon, sum(mon_ratio) AS s, count(*) AS n FROM ratios WHERE trusted GROUP BY ALL
),
others AS (
  SELECT a.wap, a.water_use, a.mon,
         sum(b.s) FILTER (b.zone_group = a.zone_group AND b.zone = a.zone) / sum(b.n) FILTER (b.zone_group = a.zone_group AND b.zone = a.zone) AS rz,
         sum(b.s) FILTER (b.zone_group = a.zone_group) / sum(b.n) FILTER (b.zone_group = a.zone_group) AS rg,
         sum(b.s) / sum(b.n) AS ro
  FROM own a JOIN own b ON b.water_use = a.water_use AND b.mon = a.mon AND b.wap <> a.wap
  WHERE a.zone_group IS NOT NULL AND a.zone IS NOT NULL
  GROUP BY ALL
),
estimates AS (
  SELECT r.water_use, r.usage, r.restr_allo * coalesce(o.rz, o.rg, o.ro) AS estimate,
         CASE WHEN o.rz IS NOT NULL THEN 'zone' WHEN o.rg IS NOT NULL THEN 'group' WHEN o.ro IS NOT NULL THEN 'overall' ELSE 'none' END AS level
  FROM ratios r LEFT JOIN others o ON o.wap = r.wap AND o.water_use = r.water_use AND o.mon = r.mon
  WHERE r.trusted
)
SELECT water_use, level, count(*) AS rows, sum(usage) AS usage, sum(estimate) AS estimated, sum(abs(estimate - usage)) AS abs_error
FROM estimates GROUP BY water_use, level
"""
IMPUTATION_LEVELS = f"WITH {USAGE_CTES} SELECT source, count(*) AS rows FROM imputed GROUP BY source"
USAGE_BY_ZONE_WATER_YEAR = f"""WITH {USAGE_CTES},
y AS (SELECT *, year(month + INTERVAL 6 MONTH) AS water_year FROM imputed)
SELECT 'zone' AS level, zone_group, zone, water_year, count(DISTINCT wap) AS waps,
       sum(restr_allo) AS restr_allo, coalesce(sum(usage_filled), 0) AS usage
FROM y GROUP BY zone_group, zone, water_year
UNION ALL
SELECT 'group', zone_group, NULL, water_year, count(DISTINCT wap), sum(restr_allo), coalesce(sum(usage_filled), 0)
FROM y GROUP BY zone_group, water_year
UNION ALL
SELECT 'all', NULL, NULL, water_year, count(DISTINCT wap), sum(restr_allo), coalesce(sum(usage_filled), 0)
FROM y GROUP BY water_year
"""

MET_CTES = """
first_loc AS (
  SELECT station, arg_min(lat, (valid_from, lat, lon)) AS lat, arg_min(lon, (valid_from, lat, lon)) AS lon
  FROM met_stations GROUP BY station
),
box AS (SELECT * FROM first_loc WHERE lon BETWEEN 169 AND 174.2 AND lat BETWEEN -45.5 AND -41.7),
props(property, variable, scale) AS (VALUES
  ('air_temperature_max_mean', 'tmax', 1.0),
  ('air_temperature_min_mean', 'tmin', 1.0),
  ('vapour_pressure_mean', 'ea', 0.1),
  ('wind_speed_mean', 'u10', 1.0),
  ('sunshine_duration_total', 'n', NULL),
  ('global_radiation_mean', 'rs', 1.0),
  ('relative_humidity_mean', 'rh', 1.0)
),
obs AS (SELECT DISTINCT o.* FROM met_observations o WHERE o.station IN (SELECT station FROM box)),
std AS (
  SELECT o.station, p.variable, o.time,
         CASE WHEN isnan(o.value) THEN NULL
              WHEN p.scale IS NULL THEN o.value / day(last_day(CAST(o.time AS DATE)))
              ELSE o.value * p.scale END AS value
  FROM obs o JOIN props p ON p.property = o.property
),
mfirst AS (
  SELECT station, variable, last_day(CAST(time AS DATE)) AS month, arg_min(value, (time, value)) AS value
  FROM std WHERE value IS NOT NULL GROUP BY ALL
)
"""
STATIONS_IN_BOX = f"WITH {MET_CTES} SELECT station, lat, lon FROM box"
MET_AVAILABILITY = f"""WITH {MET_CTES}
SELECT o.station, o.property, min(o.time) AS first_time, max(o.time) AS last_time,
       count(DISTINCT CASE WHEN o.value IS NOT NULL AND NOT isnan(o.value) THEN last_day(CAST(o.time AS DATE)) END) AS months
FROM met_observations o
WHERE o.station IN (SELECT station FROM box) AND o.property IN (SELECT property FROM props)
GROUP BY o.station, o.property
"""
STANDARDISE_MET = f"WITH {MET_CTES} SELECT * FROM std"
MONTHLY_FIRST = f"WITH {MET_CTES} SELECT * FROM mfirst"
MONTHLY_MET = f"""WITH {MET_CTES}
SELECT m.station, m.month, b.lat, b.lon,
       max(CASE WHEN variable = 'tmax' THEN value END) AS tmax,
       max(CASE WHEN variable = 'tmin' THEN value END) AS tmin,
       max(CASE WHEN variable = 'ea' THEN value END) AS ea,
       max(CASE WHEN variable = 'u10' THEN value END) AS u10,
       max(CASE WHEN variable = 'n' THEN value END) AS n,
       max(CASE WHEN variable = 'rs' THEN value END) AS rs,
       max(CASE WHEN variable = 'rh' THEN value END) AS rh
FROM mfirst m JOIN box b ON b.station = m.station
GROUP BY m.station, m.month, b.lat, b.lon
HAVING max(CASE WHEN variable = 'tmax' THEN value END) IS NOT NULL
   AND max(CASE WHEN variable = 'tmin' THEN value END) IS NOT NULL
"""



# Catchment chain: validity by a recursive downstream walk, nearest segment
# by brute force, upstream closure by a recursive upstream walk, and the
# even-odd test over every (site, cell) pair.
CATCH_CTES = f"""
walk(start, cur, steps, visited) AS (
  SELECT reach_id, reach_id, 0, [reach_id] FROM reaches
  UNION ALL
  SELECT w.start, r.downstream_id, w.steps + 1, list_append(w.visited, r.downstream_id)
  FROM walk w JOIN reaches r ON r.reach_id = w.cur
  WHERE r.downstream_id IS NOT NULL AND NOT list_contains(w.visited, r.downstream_id)
),
last_node AS (SELECT start, arg_max(cur, steps) AS cur FROM walk GROUP BY start),
bad AS (
  SELECT l.start AS reach_id FROM last_node l LEFT JOIN reaches r ON r.reach_id = l.cur
  WHERE r.reach_id IS NULL OR r.downstream_id IS NOT NULL
),
creq AS (
  SELECT DISTINCT t.site, s.x, s.y
  FROM (SELECT regexp_replace(site, '^\\s+|\\s+$', '', 'g') AS site FROM site_list) t
  JOIN sites s ON s.site = t.site
  WHERE t.site <> ''
),
valid AS (SELECT * FROM reaches WHERE reach_id NOT IN (SELECT reach_id FROM bad) AND len(geometry) > 0),
seg_idx AS (SELECT reach_id, geometry, unnest(range(1, greatest(len(geometry), 2))) AS i FROM valid),
segs AS (
  SELECT reach_id, geometry[i].x AS ax, geometry[i].y AS ay,
         geometry[CASE WHEN len(geometry) = 1 THEN 1 ELSE i + 1 END].x AS bx,
         geometry[CASE WHEN len(geometry) = 1 THEN 1 ELSE i + 1 END].y AS by_
  FROM seg_idx
),
seg_t AS (
  SELECT q.site, q.x, q.y, s.*,
         CASE WHEN (s.bx - s.ax) ^ 2 + (s.by_ - s.ay) ^ 2 > 0
              THEN greatest(0.0, least(1.0, ((q.x - s.ax) * (s.bx - s.ax) + (q.y - s.ay) * (s.by_ - s.ay))
                                             / ((s.bx - s.ax) ^ 2 + (s.by_ - s.ay) ^ 2)))
              ELSE 0.0 END AS t
  FROM creq q CROSS JOIN segs s WHERE q.x IS NOT NULL AND q.y IS NOT NULL
),
seg_d AS (
  SELECT site, reach_id,
         sqrt((x - (ax + t * (bx - ax))) ^ 2 + (y - (ay + t * (by_ - ay))) ^ 2) AS d
  FROM seg_t
),
snapped AS (SELECT site, arg_min(reach_id, (d, reach_id)) AS reach_id, min(d) AS distance FROM seg_d GROUP BY site),
up(site, reach_id, depth) AS (
  SELECT site, reach_id, 0 FROM snapped
  UNION ALL
  SELECT u.site, r.reach_id, u.depth + 1 FROM up u JOIN reaches r ON r.downstream_id = u.reach_id
),
in_cells AS (
  SELECT s.site, r.reach_id
  FROM sites s CROSS JOIN reaches r
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND r.cell IS NOT NULL AND len(r.cell) > 0
    AND list_sum(list_transform(r.cell, lambda ring: coalesce(list_sum(list_transform(range(1, len(ring) + 1), lambda i:
      CASE WHEN ((ring[i].x > s.x) <> (ring[i % len(ring) + 1].x > s.x))
             AND CASE WHEN ring[i % len(ring) + 1].x > ring[i].x
                      THEN (s.x - ring[i].x) * (ring[i % len(ring) + 1].y - ring[i].y)
                           > (s.y - ring[i].y) * (ring[i % len(ring) + 1].x - ring[i].x)
                      ELSE (s.x - ring[i].x) * (ring[i % len(ring) + 1].y - ring[i].y)
                           < (s.y - ring[i].y) * (ring[i % len(ring) + 1].x - ring[i].x) END
           THEN 1 ELSE 0 END)), 0))) % 2 = 1
),
consented AS (SELECT DISTINCT wap FROM consents WHERE status IN {CONSENT_STATUS_LIST}),
takes AS (
  SELECT p.site, p.wap, s.zone_group, s.zone, s.x, s.y
  FROM (SELECT DISTINCT u.site, c.site AS wap FROM up u JOIN in_cells c ON c.reach_id = u.reach_id
        WHERE c.site IN (SELECT wap FROM consented)) p
  JOIN sites s ON s.site = p.wap
)
"""
SNAP_SITES_TO_REACHES = f"WITH RECURSIVE {CATCH_CTES} SELECT * FROM snapped"
UPSTREAM_REACHES = f"WITH RECURSIVE {CATCH_CTES} SELECT * FROM up"
SITES_IN_CELLS = f"WITH RECURSIVE {CATCH_CTES} SELECT * FROM in_cells"
UPSTREAM_TAKES = f"WITH RECURSIVE {CATCH_CTES} SELECT * FROM takes"
SITE_ALLOCATIONS = f"""WITH RECURSIVE {CATCH_CTES}
SELECT DISTINCT t.site, c.consent_id, c.wap, c.status, c.water_use, c.from_date, c.to_date,
       c.from_month, c.to_month, c.daily_volume
FROM takes t JOIN consents c ON c.wap = t.wap
WHERE c.status IN {CONSENT_STATUS_LIST} AND c.from_date <= DATE '2018-06-30'
  AND (c.to_date IS NULL OR c.to_date >= DATE '2007-07-31')
"""
CELL_AREAS = """
areas AS (
  SELECT reach_id, CASE WHEN cell IS NULL OR len(cell) = 0 THEN 0.0 ELSE
    list_sum(list_transform(range(1, len(cell) + 1), lambda k: (CASE WHEN k = 1 THEN 1 ELSE -1 END) * abs(
      list_sum(list_transform(range(1, len(cell[k]) + 1), lambda i:
        cell[k][i].x * cell[k][i % len(cell[k]) + 1].y - cell[k][i % len(cell[k]) + 1].x * cell[k][i].y)) / 2)))
  END AS area
  FROM reaches
)
"""
CATCHMENT_AREAS = f"""WITH RECURSIVE {CATCH_CTES}, {CELL_AREAS}
SELECT u.site, count(*) AS reaches, sum(a.area) / 1e6 AS area_km2 FROM up u JOIN areas a USING (reach_id) GROUP BY u.site
"""
# Every reach with all reaches that a walk down from it passes.
NETWORK_ABSTRACTION = f"""WITH RECURSIVE {CATCH_CTES}, {USAGE_CTES}, {CELL_AREAS},
owners AS (
  SELECT site AS wap, min(reach_id) AS reach_id FROM in_cells
  WHERE reach_id NOT IN (SELECT reach_id FROM bad) AND site IN (SELECT wap FROM consented) GROUP BY site
),
volumes AS (SELECT wap, sum(usage_filled) AS volume FROM imputed GROUP BY wap),
taken AS (
  SELECT reach_id, count(*) AS waps, coalesce(sum(volume), 0) AS volume FROM owners LEFT JOIN volumes USING (wap) GROUP BY reach_id
)
SELECT w.cur AS reach_id, sum(a.area) / 1e6 AS area_km2, CAST(coalesce(sum(t.waps), 0) AS BIGINT) AS waps,
       coalesce(sum(t.volume), 0.0) AS volume
FROM walk w JOIN areas a ON a.reach_id = w.start LEFT JOIN taken t ON t.reach_id = w.start
WHERE w.start NOT IN (SELECT reach_id FROM bad)
GROUP BY w.cur
"""
SITE_TREE = f"""WITH RECURSIVE {CATCH_CTES},
down(site, start, cur, steps) AS (
  SELECT s.site, s.reach_id, r.downstream_id, 1 FROM snapped s JOIN reaches r ON r.reach_id = s.reach_id
  WHERE r.downstream_id IS NOT NULL
  UNION ALL
  SELECT d.site, d.start, r.downstream_id, d.steps + 1 FROM down d JOIN reaches r ON r.reach_id = d.cur
  WHERE r.downstream_id IS NOT NULL AND d.cur NOT IN (SELECT reach_id FROM snapped)
),
first_hit AS (
  SELECT d.site, min(d.steps) AS steps FROM down d WHERE d.cur IN (SELECT reach_id FROM snapped) GROUP BY d.site
)
SELECT f.site, s.site AS downstream_site, CAST(f.steps AS INTEGER) AS steps
FROM first_hit f JOIN down d ON d.site = f.site AND d.steps = f.steps JOIN snapped s ON s.reach_id = d.cur
"""


FLOW_TAIL = f"""
fit2 AS (
  SELECT site, recorder_1, recorder_2, n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS slope_1, b2 AS slope_2,
         CASE WHEN cyy = 0 THEN 1.0 ELSE (b1 * c1y + b2 * c2y) / cyy END AS r2
  FROM (
    SELECT *, (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
              (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2
    FROM (
      SELECT a.site, a.recorder AS recorder_1, b.recorder AS recorder_2, count(*) AS n,
             var_pop(ln(a.recorded)) AS c11, var_pop(ln(b.recorded)) AS c22, var_pop(ln(a.gauged)) AS cyy,
             covar_pop(ln(a.recorded), ln(b.recorded)) AS c12, covar_pop(ln(a.recorded), ln(a.gauged)) AS c1y,
             covar_pop(ln(b.recorded), ln(a.gauged)) AS c2y,
             avg(ln(a.recorded)) AS m1, avg(ln(b.recorded)) AS m2, avg(ln(a.gauged)) AS my
      FROM pairs a JOIN pairs b ON a.site = b.site AND a.date = b.date AND a.recorder < b.recorder
      GROUP BY a.site, a.recorder, b.recorder
    ) WHERE n >= 8 AND c11 > 0 AND c22 > 0 AND c11 * c22 - c12 * c12 > 1e-12 * c11 * c22
  )
),
fit2f AS (SELECT *, CASE WHEN r2 >= 1 THEN 'Infinity'::DOUBLE ELSE (r2 / 2) / ((1 - r2) / (n - 3)) END AS f FROM fit2),
fit1 AS ({FIT_ONE_SELECT}),
cands AS (
  SELECT site, [recorder] AS predictors, [slope] AS slopes, intercept, r2, f, n, 1 AS k FROM fit1
  UNION ALL
  SELECT site, [recorder_1, recorder_2], [slope_1, slope_2], intercept, r2, f, n, 2 FROM fit2f
),
models AS (
  SELECT site, predictors, slopes, intercept, r2, f, n FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY f DESC, k, predictors) AS rn FROM cands
  ) WHERE rn = 1
),
terms AS (
  SELECT site, intercept, unnest(predictors) AS recorder, unnest(slopes) AS slope, len(predictors) AS nk FROM models
),
predicted AS (
  SELECT t.site, f.date, greatest(0.0, exp(any_value(t.intercept) + sum(t.slope * ln(CASE WHEN f.flow <= 0 THEN 0.001 ELSE f.flow END)))) AS flow
  FROM terms t JOIN rflows f ON f.site = t.recorder
  GROUP BY t.site, f.date HAVING count(*) = any_value(t.nk)
),
estimation AS (
  SELECT f.site, f.date, f.flow, 'recorded' AS source FROM rflows f JOIN split s ON s.site = f.site AND s.role = 'recorded'
  UNION ALL
  SELECT site, date, flow, 'predicted' FROM predicted
),
ids AS (
  SELECT DISTINCT regexp_replace(site, '^\\s+|\\s+$', '', 'g') AS site FROM site_list
  WHERE regexp_replace(site, '^\\s+|\\s+$', '', 'g') <> ''
),
gcount AS (
  SELECT site, count(DISTINCT date) AS gaugings FROM daily_values
  WHERE dataset_id IN (SELECT dataset_id FROM cls WHERE kind = 'manual')
    AND value > 0 AND NOT isnan(value) AND date BETWEEN {PERIOD}
  GROUP BY site
),
status AS (
  SELECT i.site,
    CASE WHEN s.site IS NULL THEN 'unknown_site'
         WHEN sp.role = 'recorded' AND i.site IN (SELECT site FROM rflows) THEN 'recorded'
         WHEN sp.role = 'recorded' THEN 'recorder_incomplete'
         WHEN i.site IN (SELECT site FROM models) THEN 'predicted'
         WHEN s.x IS NULL OR s.y IS NULL THEN 'no_coordinates'
         WHEN i.site NOT IN (SELECT site FROM in_range) THEN 'no_recorder_in_range'
         ELSE 'too_few_gaugings' END AS status,
    coalesce(g.gaugings, 0) AS gaugings
  FROM ids i LEFT JOIN sites s ON s.site = i.site LEFT JOIN split sp ON sp.site = i.site
  LEFT JOIN gcount g ON g.site = i.site
)
"""
FIT_TWO_RECORDERS = f"WITH {FLOW_CTES}, {FLOW_TAIL} SELECT * FROM fit2f"
BEST_FLOW_MODEL = f"WITH {FLOW_CTES}, {FLOW_TAIL} SELECT * FROM models"
# Every gauging beside a fit on all other gaugings of its site.
FLOW_MODEL_VALIDATION = f"""WITH {FLOW_CTES}, {FLOW_TAIL},
used AS (
  SELECT m.site, p.date, ln(p.recorded) AS x1, ln(q.recorded) AS x2, ln(p.gauged) AS y,
         m.intercept + m.slopes[1] * ln(p.recorded) + coalesce(m.slopes[2] * ln(q.recorded), 0) - ln(p.gauged) AS fitted
  FROM models m JOIN pairs p ON p.site = m.site AND p.recorder = m.predictors[1]
  LEFT JOIN pairs q ON q.site = m.site AND q.recorder = m.predictors[2] AND q.date = p.date
  WHERE len(m.predictors) = 1 OR q.site IS NOT NULL
),
refits AS (
  SELECT a.site, a.date, a.x1, a.x2, a.y, a.fitted, avg(b.x1) AS m1, avg(b.x2) AS m2, avg(b.y) AS my,
         var_pop(b.x1) AS c11, var_pop(b.x2) AS c22, covar_pop(b.x1, b.x2) AS c12, covar_pop(b.x1, b.y) AS c1y, covar_pop(b.x2, b.y) AS c2y
  FROM used a JOIN used b ON b.site = a.site AND b.date <> a.date GROUP BY ALL
),
errors AS (
  SELECT site, fitted,
         CASE WHEN c11 > 0 AND x2 IS NULL THEN my + c1y / c11 * (x1 - m1) - y
              WHEN c11 > 0 AND c22 > 0 AND c11 * c22 - c12 * c12 > 1e-12 * c11 * c22
              THEN my + ((c22 * c1y - c12 * c2y) * (x1 - m1) + (c11 * c2y - c12 * c1y) * (x2 - m2)) / (c11 * c22 - c12 * c12) - y END AS error
  FROM refits
)
SELECT site, count(*) AS n, count(error) AS tested, exp(sqrt(avg(error * error))) AS test_factor, exp(sqrt(avg(fitted * fitted))) AS fit_factor
FROM errors GROUP BY site
"""
PREDICT_FLOWS = f"WITH {FLOW_CTES}, {FLOW_TAIL} SELECT * FROM predicted"
FLOW_ESTIMATION = f"WITH {FLOW_CTES}, {FLOW_TAIL} SELECT * FROM estimation"
FLOW_NOWCAST = f"""WITH {FLOW_CTES}, {FLOW_TAIL},
later AS (
  SELECT site, date, avg(value) AS flow FROM (
    SELECT DISTINCT v.site, v.date, v.value FROM daily_values v JOIN rds r ON r.site = v.site AND r.dataset_id = v.dataset_id
    WHERE v.value IS NOT NULL AND NOT isnan(v.value) AND v.date > DATE '2018-06-30'
  ) GROUP BY site, date
)
SELECT site, date, flow, 'recorded' AS source FROM later WHERE site IN (SELECT site FROM estimation WHERE source = 'recorded')
UNION ALL
SELECT t.site, l.date, greatest(0.0, exp(any_value(t.intercept) + sum(t.slope * ln(CASE WHEN l.flow <= 0 THEN 0.001 ELSE l.flow END)))), 'predicted'
FROM terms t JOIN later l ON l.site = t.recorder
GROUP BY t.site, l.date HAVING count(*) = any_value(t.nk)
"""
FLOW_STATUS = f"WITH {FLOW_CTES}, {FLOW_TAIL} SELECT * FROM status"


PEER_USAGE_CTES = (
    USAGE_CTES.replace(
        "FROM current_readings GROUP BY ALL",
        "FROM current_readings WHERE wap IN (SELECT wap FROM peer_waps) GROUP BY ALL",
    ).replace(
        "crows AS (SELECT DISTINCT * FROM consents)",
        "crows AS (SELECT DISTINCT * FROM consents WHERE wap IN (SELECT wap FROM peer_waps))",
    )
)

NAT_CTES = f"""
{CATCH_CTES},
peer_waps AS (
  SELECT site AS wap FROM sites
  WHERE zone_group IN (SELECT zone_group FROM takes WHERE zone_group IS NOT NULL)
),
{PEER_USAGE_CTES},
rates AS (
  SELECT wap, month, coalesce(sum(usage_filled), 0) / (day(last_day(month)) * 86400) AS usage_rate
  FROM imputed GROUP BY wap, month
),
up_rates AS (SELECT * FROM rates WHERE wap IN (SELECT wap FROM takes)),
knots AS (
  SELECT wap, month - CAST(round_even(day(last_day(month)) / 2, 0) AS INTEGER) AS date, usage_rate AS rate, 'mid' AS kind
  FROM up_rates
  UNION ALL
  SELECT wap, CAST(date_trunc('month', min(month)) AS DATE), arg_min(usage_rate, month), 'start' FROM up_rates GROUP BY wap
  UNION ALL
  SELECT wap, max(month), arg_max(usage_rate, month), 'end' FROM up_rates GROUP BY wap
),
kx AS (SELECT wap, rate AS y, datediff('day', DATE '1970-01-01', date) AS x FROM knots),
kw AS (
  SELECT *, lag(x) OVER w AS xp, lag(y) OVER w AS yp, lead(x) OVER w AS xn, lead(y) OVER w AS yn
  FROM kx WINDOW w AS (PARTITION BY wap ORDER BY x)
),
ks AS (
  SELECT *, CASE WHEN xp IS NULL OR xn IS NULL THEN 0.0
                 WHEN ((y - yp) / (x - xp)) * ((yn - y) / (xn - x)) <= 0 THEN 0.0
                 ELSE (3 * (xn - x) + 3 * (x - xp))
                      / ((2 * (xn - x) + (x - xp)) / ((y - yp) / (x - xp)) + ((xn - x) + 2 * (x - xp)) / ((yn - y) / (xn - x)))
            END AS d
  FROM kw
),
kd AS (SELECT *, lead(d) OVER (PARTITION BY wap ORDER BY x) AS dn FROM ks),
pdays AS (SELECT *, unnest(range(x, coalesce(xn, x + 1))) AS dayn FROM kd),
daily AS (
  SELECT wap, CAST(DATE '1970-01-01' + CAST(dayn AS INTEGER) AS DATE) AS date,
         CASE WHEN xn IS NULL OR dayn = x THEN y
              ELSE (2 * t * t * t - 3 * t * t + 1) * y + (t * t * t - 2 * t * t + t) * h * d
                   + (3 * t * t - 2 * t * t * t) * yn + (t * t * t - t * t) * h * dn END AS rate
  FROM (SELECT *, CAST(dayn - x AS DOUBLE) / (xn - x) AS t, xn - x AS h FROM pdays)
),
site_usage AS (
  SELECT t.site, d.date, sum(d.rate) AS usage_rate
  FROM (SELECT DISTINCT site, wap FROM takes) t JOIN daily d ON d.wap = t.wap GROUP BY t.site, d.date
)
"""
USAGE_ESTIMATION = f"WITH RECURSIVE {NAT_CTES} SELECT * FROM rates"
MID_MONTH_KNOTS = f"WITH RECURSIVE {NAT_CTES} SELECT * FROM knots"
DAILY_USAGE_RATE = f"WITH RECURSIVE {NAT_CTES} SELECT * FROM daily"
SITE_DAILY_USAGE = f"WITH RECURSIVE {NAT_CTES} SELECT * FROM site_usage"
SITE_MONTHLY_ALLOCATION_USAGE = f"""WITH RECURSIVE {NAT_CTES},
per_wap AS (
  SELECT wap, month, sum(restr_allo) AS ra, coalesce(sum(usage_filled), 0) AS u FROM imputed GROUP BY wap, month
)
SELECT t.site, p.month, count(DISTINCT p.wap) AS waps, sum(p.ra) AS restr_allo, sum(p.u) AS usage
FROM (SELECT DISTINCT site, wap FROM takes) t JOIN per_wap p ON p.wap = t.wap GROUP BY t.site, p.month
"""
NATURAL_FLOW = f"""WITH RECURSIVE {FLOW_CTES}, {FLOW_TAIL}, {NAT_CTES}
SELECT e.site, e.date, e.flow, coalesce(u.usage_rate, 0) AS usage_rate, e.flow + coalesce(u.usage_rate, 0) AS nat_flow
FROM estimation e LEFT JOIN site_usage u ON u.site = e.site AND u.date = e.date
"""
FULL_ALLOCATION_FLOW = f"""
WITH shared AS (SELECT consent_id, count(DISTINCT wap) AS waps FROM consents GROUP BY consent_id),
listed AS (
  SELECT DISTINCT * FROM consents
  WHERE status IN {CONSENT_STATUS_LIST} AND daily_volume IS NOT NULL AND NOT isnan(daily_volume)
),
fractions AS (SELECT consent_id, date, min(allowed_fraction) AS fraction FROM restrictions GROUP BY ALL),
above AS (SELECT DISTINCT site, wap FROM ({UPSTREAM_TAKES})),
dates AS (SELECT DISTINCT date FROM ({NATURAL_FLOW})),
allowed AS (
  SELECT a.site, d.date, sum(c.daily_volume / s.waps * coalesce(f.fraction, 1.0)) / 86400 AS rate
  FROM listed c JOIN shared s ON s.consent_id = c.consent_id JOIN above a ON a.wap = c.wap
  JOIN dates d ON d.date >= c.from_date AND (c.to_date IS NULL OR d.date <= c.to_date)
  LEFT JOIN fractions f ON f.consent_id = c.consent_id AND f.date = d.date
  WHERE CASE WHEN c.from_month <= c.to_month THEN month(d.date) BETWEEN c.from_month AND c.to_month
             ELSE month(d.date) >= c.from_month OR month(d.date) <= c.to_month END
  GROUP BY a.site, d.date
)
SELECT n.site, n.date, n.flow, n.nat_flow, coalesce(a.rate, 0.0) AS allo_rate, n.nat_flow - coalesce(a.rate, 0.0) AS full_flow
FROM ({NATURAL_FLOW}) n LEFT JOIN allowed a ON a.site = n.site AND a.date = n.date
"""
LOW_FLOW_STATISTICS = f"""
WITH nat AS ({NATURAL_FLOW}),
weeks AS (
  SELECT a.site, a.date, avg(b.flow) AS flow, avg(b.nat_flow) AS nat_flow
  FROM nat a JOIN nat b ON b.site = a.site AND b.date BETWEEN a.date - 6 AND a.date
  GROUP BY a.site, a.date HAVING count(*) = 7
),
lows AS (
  SELECT site, year(date + INTERVAL 6 MONTH) AS year, min(flow) AS flow, min(nat_flow) AS nat_flow FROM weeks GROUP BY ALL
)
SELECT site, count(*) AS years, avg(flow) AS flow_low, avg(nat_flow) AS nat_flow_low FROM lows GROUP BY site
"""
FLOW_DURATION_CURVES = f"""
WITH nat AS ({NATURAL_FLOW}),
ranked AS (
  SELECT site, list(flow ORDER BY flow DESC) AS flows, list(nat_flow ORDER BY nat_flow DESC) AS nat_flows FROM nat GROUP BY site
)
SELECT site, CAST(p AS INTEGER) AS percent, flows[(p * len(flows) + 99) // 100] AS flow, nat_flows[(p * len(flows) + 99) // 100] AS nat_flow
FROM ranked, range(1, 100) AS percents(p)
"""
CATCHMENT_USAGE_ROLLUP = f"""WITH RECURSIVE {NAT_CTES},
pairs AS (SELECT DISTINCT site, wap FROM takes),
own AS (
  SELECT site, wap FROM pairs p
  WHERE NOT EXISTS (
    SELECT 1 FROM up u JOIN snapped s ON s.reach_id = u.reach_id JOIN pairs q ON q.site = s.site
    WHERE u.site = p.site AND u.depth > 0 AND q.wap = p.wap)
),
own_usage AS (SELECT o.site, d.date, sum(d.rate) AS rate FROM own o JOIN daily d ON d.wap = o.wap GROUP BY o.site, d.date)
SELECT s.site, s.date, coalesce(o.rate, 0.0) AS own_rate, s.usage_rate AS total_rate
FROM site_usage s LEFT JOIN own_usage o ON o.site = s.site AND o.date = s.date
"""
LOW_FLOW_TAKES = f"""WITH RECURSIVE {FLOW_CTES}, {FLOW_TAIL}, {NAT_CTES},
ranked AS (SELECT site, list(flow ORDER BY flow DESC) AS flows FROM estimation GROUP BY site),
low AS (
  SELECT e.site, e.date, count(*) OVER (PARTITION BY e.site) AS days
  FROM estimation e JOIN ranked r ON r.site = e.site AND e.flow <= r.flows[(95 * len(r.flows) + 99) // 100]
),
mean_rates AS (
  SELECT t.site, t.wap, any_value(l.days) AS days, coalesce(sum(d.rate), 0.0) / any_value(l.days) AS rate
  FROM (SELECT DISTINCT site, wap FROM takes) t JOIN low l ON l.site = t.site LEFT JOIN daily d ON d.wap = t.wap AND d.date = l.date
  GROUP BY t.site, t.wap
)
SELECT site, wap, days, rate, rate / nullif(sum(rate) OVER (PARTITION BY site), 0) AS share FROM mean_rates
"""
USAGE_REVISIONS = f"""
WITH latest AS (SELECT site, last_day(date) AS month, avg(usage_rate) AS latest_rate FROM ({SITE_DAILY_USAGE}) GROUP BY ALL),
previous AS (
  SELECT site, last_day(date) AS month, avg(usage_rate) AS previous_rate
  FROM ({SITE_DAILY_USAGE.replace("meter_readings", "(SELECT * FROM meter_readings WHERE loaded_at < TIMESTAMP '2018-07-01')")})
  GROUP BY ALL
)
SELECT site, month, previous_rate, latest_rate FROM previous FULL JOIN latest USING (site, month)
"""
# Natural flow with the one text changed that each scenario's setting stands for.
SCENARIO_FLOWS = {
    "base": NATURAL_FLOW,
    "period": NATURAL_FLOW.replace("2007-07-31", "2010-07-01").replace("2007-07-01", "2010-07-01").replace("2018-06-30", "2015-06-30"),
    "radius": NATURAL_FLOW.replace("<= 50000", "<= 25000"),
    "gaugings": NATURAL_FLOW.replace(">= 8", ">= 12"),
    "active": NATURAL_FLOW.replace(CONSENT_STATUS_LIST, "('Issued - Active')"),
    "zero": NATURAL_FLOW.replace(
        "up_rates AS (SELECT * FROM rates WHERE wap IN (SELECT wap FROM takes))",
        """spans AS (
  SELECT wap, unnest(generate_series(date_trunc('month', min(month))::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS m
  FROM rates GROUP BY wap
),
up_rates AS (
  SELECT s.wap, last_day(s.m) AS month, coalesce(r.usage_rate, 0.0) AS usage_rate
  FROM spans s LEFT JOIN rates r ON r.wap = s.wap AND r.month = last_day(s.m) WHERE s.wap IN (SELECT wap FROM takes)
)""",
    ),
    "calendar": NATURAL_FLOW.replace(
        "FROM (SELECT DISTINCT date FROM rec)",
        "FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2007-07-31', TIMESTAMP '2018-06-30', INTERVAL 1 DAY)) AS DATE) AS date)",
    ),
}
SCENARIO_COMPARISON = " UNION ALL ".join(
    f"SELECT '{name}' AS scenario, site, count(*) AS days, avg(flow) AS flow, avg(usage_rate) AS usage_rate, avg(nat_flow) AS nat_flow "
    f"FROM ({sql}) GROUP BY site"
    for name, sql in SCENARIO_FLOWS.items()
)


ZONE_CENTROIDS = """
WITH rings AS (
  SELECT zone, zone_group, k, geometry[k] AS r
  FROM (SELECT zone, zone_group, geometry, unnest(range(1, len(geometry) + 1)) AS k FROM zones)
),
ring_stats AS (
  SELECT zone, zone_group, CASE WHEN k = 1 THEN 1 ELSE -1 END AS w,
    list_sum(list_transform(range(1, len(r) + 1), lambda i:
      r[i].x * r[i % len(r) + 1].y - r[i % len(r) + 1].x * r[i].y)) / 2 AS a,
    list_sum(list_transform(range(1, len(r) + 1), lambda i:
      (r[i].x + r[i % len(r) + 1].x) * (r[i].x * r[i % len(r) + 1].y - r[i % len(r) + 1].x * r[i].y))) AS mx,
    list_sum(list_transform(range(1, len(r) + 1), lambda i:
      (r[i].y + r[i % len(r) + 1].y) * (r[i].x * r[i % len(r) + 1].y - r[i % len(r) + 1].x * r[i].y))) AS my
  FROM rings
)
SELECT zone, zone_group, sum(w * abs(a)) AS area,
       sum(w * sign(a) * mx / 6) / sum(w * abs(a)) AS x,
       sum(w * sign(a) * my / 6) / sum(w * abs(a)) AS y
FROM ring_stats GROUP BY zone, zone_group
"""


# Transverse Mercator by the classic power series in longitude difference
# (Snyder 1987, eqs. 8-9 to 8-10), an independent statement of the grid
# coordinates: GRS80, central meridian 173, scale 0.9996, false easting
# 1,600,000 m and false northing 10,000,000 m.
_A, _F = 6378137.0, 1 / 298.257222101
_E2 = _F * (2 - _F)
_EP2 = _E2 / (1 - _E2)
PROJECT_STATIONS = f"""
WITH {MET_CTES},
p AS (SELECT station, radians(lat) AS phi, radians(lon - 173.0) AS dl FROM box),
q AS (
  SELECT station, phi,
         {_A} / sqrt(1 - {_E2} * sin(phi) ^ 2) AS nu,
         tan(phi) ^ 2 AS t, {_EP2} * cos(phi) ^ 2 AS c, dl * cos(phi) AS aa,
         {_A} * ((1 - {_E2} / 4 - 3 * {_E2 ** 2} / 64 - 5 * {_E2 ** 3} / 256) * phi
                 - (3 * {_E2} / 8 + 3 * {_E2 ** 2} / 32 + 45 * {_E2 ** 3} / 1024) * sin(2 * phi)
                 + (15 * {_E2 ** 2} / 256 + 45 * {_E2 ** 3} / 1024) * sin(4 * phi)
                 - (35 * {_E2 ** 3} / 3072) * sin(6 * phi)) AS m
  FROM p
)
SELECT station,
       1600000 + 0.9996 * nu * (aa + (1 - t + c) * aa ^ 3 / 6
                                + (5 - 18 * t + t ^ 2 + 72 * c - 58 * {_EP2}) * aa ^ 5 / 120) AS x,
       10000000 + 0.9996 * (m + nu * tan(phi) * (aa ^ 2 / 2 + (5 - t + 9 * c + 4 * c ^ 2) * aa ^ 4 / 24
                                + (61 - 58 * t + t ^ 2 + 600 * c - 330 * {_EP2}) * aa ^ 6 / 720)) AS y
FROM q
"""


# FAO-56 monthly ETo per station: elevation 500 m, wind sensor at 10 m,
# soil heat flux from adjacent calendar months, and forward-limited linear
# gap filling (at most 10 missing months after each known month).
STATION_ETO = f"""
WITH {MET_CTES},
mm AS (
  SELECT m.station, m.month, b.lat,
         max(CASE WHEN variable = 'tmax' THEN value END) AS tmax,
         max(CASE WHEN variable = 'tmin' THEN value END) AS tmin,
         max(CASE WHEN variable = 'ea' THEN value END) AS ea,
         max(CASE WHEN variable = 'u10' THEN value END) AS u10,
         max(CASE WHEN variable = 'n' THEN value END) AS n,
         max(CASE WHEN variable = 'rs' THEN value END) AS rs,
         max(CASE WHEN variable = 'rh' THEN value END) AS rh
  FROM mfirst m JOIN box b ON b.station = m.station
  GROUP BY m.station, m.month, b.lat
  HAVING max(CASE WHEN variable = 'tmax' THEN value END) IS NOT NULL
     AND max(CASE WHEN variable = 'tmin' THEN value END) IS NOT NULL
),
tt AS (
  SELECT mm.*, (tmax + tmin) / 2 AS t, year(month) * 12 + month(month) AS mi,
         radians(lat) AS phi, dayofyear(make_date(year(month), month(month), 15)) AS j
  FROM mm
),
adj AS (
  SELECT a.*, p.t AS tp, n_.t AS tn FROM tt a
  LEFT JOIN tt p ON p.station = a.station AND p.mi = a.mi - 1
  LEFT JOIN tt n_ ON n_.station = a.station AND n_.mi = a.mi + 1
),
terms AS (
  SELECT *,
    0.6108 * exp(17.27 * tmax / (tmax + 237.3)) AS etx, 0.6108 * exp(17.27 * tmin / (tmin + 237.3)) AS etn,
    0.6108 * exp(17.27 * t / (t + 237.3)) AS et,
    1 + 0.033 * cos(2 * pi() * j / 365) AS dr, 0.409 * sin(2 * pi() * j / 365 - 1.39) AS dec,
    CASE WHEN tp IS NOT NULL AND tn IS NOT NULL THEN 0.07 * (tn - tp)
         WHEN tp IS NOT NULL THEN 0.14 * (t - tp) ELSE 0.0 END AS g,
    0.000665 * 101.3 * pow((293 - 0.0065 * 500) / 293, 5.26) AS gamma
  FROM adj
),
rad AS (
  SELECT *, acos(greatest(-1.0, least(1.0, -tan(phi) * tan(dec)))) AS ws FROM terms
),
rad2 AS (
  SELECT *, 24 * 60 / pi() * 0.0820 * dr * (ws * sin(phi) * sin(dec) + cos(phi) * cos(dec) * sin(ws)) AS ra,
         24 * ws / pi() AS daylight FROM rad
),
full_terms AS (
  SELECT *, (etx + etn) / 2 AS es,
    coalesce(ea, rh / 100 * (etx + etn) / 2, etn) AS ea_, coalesce(u10 * 4.87 / ln(67.8 * 10 - 5.42), 2.0) AS u2,
    coalesce(rs, (0.25 + 0.5 * n / daylight) * ra, 0.16 * sqrt(greatest(tmax - tmin, 0)) * ra) AS rs_,
    4098 * et / ((t + 237.3) ^ 2) AS delta, (0.75 + 2e-5 * 500) * ra AS rso
  FROM rad2
),
known AS (
  SELECT station, month, mi,
    (0.408 * delta * ((0.77 * rs_ - 4.903e-9 * ((tmax + 273.16) ^ 4 + (tmin + 273.16) ^ 4) / 2
                        * (0.34 - 0.14 * sqrt(ea_)) * (1.35 * least(1.0, rs_ / rso) - 0.35)) - g)
     + gamma * 900 / (t + 273) * u2 * (es - ea_)) / (delta + gamma * (1 + 0.34 * u2)) AS eto
  FROM full_terms
),
nexts AS (
  SELECT *, lead(mi) OVER w AS mi1, lead(month) OVER w AS m1, lead(eto) OVER w AS eto1
  FROM known WINDOW w AS (PARTITION BY station ORDER BY mi)
),
spine AS (
  SELECT station, month AS m0, mi, mi1, m1, eto, eto1, unnest(range(mi, coalesce(mi1, mi + 1))) AS k FROM nexts
),
filled AS (
  SELECT station, last_day(make_date(CAST((k - 1) // 12 AS INTEGER), CAST((k - 1) % 12 + 1 AS INTEGER), 1)) AS month,
         k, mi, m0, m1, eto, eto1, mi1
  FROM spine
)
SELECT station, month,
       CASE WHEN k = mi THEN eto
            WHEN k - mi <= 10 OR mi1 - k <= 10 THEN eto + (eto1 - eto) * datediff('day', m0, month) / datediff('day', m0, m1) END AS eto_day,
       CASE WHEN k = mi THEN eto
            WHEN k - mi <= 10 OR mi1 - k <= 10 THEN eto + (eto1 - eto) * datediff('day', m0, month) / datediff('day', m0, m1) END
         * day(month) AS eto_month,
       (k > mi AND (k - mi <= 10 OR mi1 - k <= 10)) AS filled
FROM filled
"""


# The Delaunay triangle around a place is, of all triples of points around it, the one with the least weighted sum of
# squared distances to the place.
ZONE_ETO_CTES = f"""
station_eto AS ({STATION_ETO}), placed AS ({PROJECT_STATIONS}), centroids AS ({ZONE_CENTROIDS}),
known AS (
  SELECT month, x, y, eto_day AS v FROM station_eto JOIN placed USING (station)
  WHERE eto_day IS NOT NULL AND month BETWEEN DATE '2007-07-31' AND DATE '2018-06-30'
),
triples AS (
  SELECT z.zone, z.x, z.y, a.month, a.x AS ax, a.y AS ay, a.v AS av, b.x AS bx, b.y AS b_y, b.v AS bv, c.x AS cx, c.y AS cy, c.v AS cv,
         (b.y - c.y) * (a.x - c.x) + (c.x - b.x) * (a.y - c.y) AS det
  FROM known a JOIN known b ON b.month = a.month AND (b.x, b.y) > (a.x, a.y)
  JOIN known c ON c.month = a.month AND (c.x, c.y) > (b.x, b.y) CROSS JOIN centroids z
),
corners AS (
  SELECT *, ((b_y - cy) * (x - cx) + (cx - bx) * (y - cy)) / det AS l1, ((cy - ay) * (x - cx) + (ax - cx) * (y - cy)) / det AS l2
  FROM triples WHERE abs(det) > 1e-9
),
surface AS (
  SELECT zone, month,
         greatest(0, arg_min(l1 * av + l2 * bv + (1 - l1 - l2) * cv,
           l1 * ((ax - x) ^ 2 + (ay - y) ^ 2) + l2 * ((bx - x) ^ 2 + (b_y - y) ^ 2)
           + (1 - l1 - l2) * ((cx - x) ^ 2 + (cy - y) ^ 2))) AS eto_day
  FROM corners WHERE least(l1, l2, 1 - l1 - l2) >= -1e-9 GROUP BY zone, month
),
zone_eto AS (
  SELECT z.zone, z.zone_group, z.area, m.month, s.eto_day, s.eto_day * day(m.month) AS eto_month
  FROM centroids z
  CROSS JOIN (SELECT last_day(unnest(generate_series(DATE '2007-07-01', DATE '2018-06-01', INTERVAL 1 MONTH))) AS month) m
  LEFT JOIN surface s ON s.zone = z.zone AND s.month = m.month
)
"""
ZONE_ETO_LINEAR = f"WITH {ZONE_ETO_CTES} SELECT zone, zone_group, month, eto_day, eto_month FROM zone_eto"
ZONE_IRRIGATION_ETO = f"""WITH {USAGE_CTES}, {ZONE_ETO_CTES},
used AS (
  SELECT zone_group, zone, last_day(month) AS month, coalesce(sum(usage_filled), 0) AS irrigation, count(DISTINCT wap) AS waps
  FROM imputed WHERE water_use = 'irrigation' GROUP BY ALL
)
SELECT e.zone, e.zone_group, e.month, eto_month, coalesce(waps, 0) AS waps, coalesce(irrigation, 0) AS irrigation,
       1000 * coalesce(irrigation, 0) / nullif(area, 0) AS irrigation_mm
FROM zone_eto e LEFT JOIN used u ON u.zone_group = e.zone_group AND u.zone = e.zone AND u.month = e.month
"""


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL, for every query with a statement here."""
    return {
        "classify_datasets": CLASSIFY_DATASETS,
        "recorder_datasets": RECORDER_DATASETS,
        "requested_sites": REQUESTED_SITES,
        "split_sites": SPLIT_SITES,
        "series_scan": SERIES_SCAN,
        "fill_gaps": FILL_GAPS,
        "recorder_flows": RECORDER_FLOWS,
        "recorders_in_range": RECORDERS_IN_RANGE,
        "pair_gaugings": PAIR_GAUGINGS,
        "fit_one_recorder": FIT_ONE_RECORDER,
        "consented_waps": CONSENTED_WAPS,
        "network_check": NETWORK_CHECK,
        "catalogue_check": CATALOGUE_CHECK,
        "load_consents": LOAD_CONSENTS,
        "ingest_daily_values": INGEST_DAILY_VALUES,
        "daily_values_stream": INGEST_DAILY_VALUES,
        "ingest_meter_readings": INGEST_METER_READINGS,
        "meter_monthly_usage": METER_MONTHLY_USAGE,
        "meter_usage_stream": METER_MONTHLY_USAGE,
        "monthly_allocation_usage": MONTHLY_ALLOCATION_USAGE,
        "water_year_totals": WATER_YEAR_TOTALS,
        "usage_ratios": USAGE_RATIOS,
        "peer_ratios": PEER_RATIOS,
        "impute_usage": IMPUTE_USAGE,
        "monthly_usage_rate": MONTHLY_USAGE_RATE,
        "usage_fill_validation": USAGE_FILL_VALIDATION,
        "imputation_levels": IMPUTATION_LEVELS,
        "usage_by_zone_water_year": USAGE_BY_ZONE_WATER_YEAR,
        "stations_in_box": STATIONS_IN_BOX,
        "met_availability": MET_AVAILABILITY,
        "standardise_met": STANDARDISE_MET,
        "monthly_first": MONTHLY_FIRST,
        "met_monthly_stream": MONTHLY_FIRST,
        "monthly_met": MONTHLY_MET,
        "zone_centroids": ZONE_CENTROIDS,
        "project_stations": PROJECT_STATIONS,
        "zone_eto_linear": ZONE_ETO_LINEAR,
        "snap_sites_to_reaches": SNAP_SITES_TO_REACHES,
        "upstream_reaches": UPSTREAM_REACHES,
        "sites_in_cells": SITES_IN_CELLS,
        "site_allocations": SITE_ALLOCATIONS,
        "catchment_areas": CATCHMENT_AREAS,
        "network_abstraction": NETWORK_ABSTRACTION,
        "site_tree": SITE_TREE,
        "fit_two_recorders": FIT_TWO_RECORDERS,
        "best_flow_model": BEST_FLOW_MODEL,
        "flow_model_validation": FLOW_MODEL_VALIDATION,
        "predict_flows": PREDICT_FLOWS,
        "flow_status": FLOW_STATUS,
        "mid_month_knots": MID_MONTH_KNOTS,
        "daily_usage_rate": DAILY_USAGE_RATE,
        "site_daily_usage": SITE_DAILY_USAGE,
        "site_monthly_allocation_usage": SITE_MONTHLY_ALLOCATION_USAGE,
        "natural_flow": NATURAL_FLOW,
        "full_allocation_flow": FULL_ALLOCATION_FLOW,
        "low_flow_statistics": LOW_FLOW_STATISTICS,
        "flow_duration_curves": FLOW_DURATION_CURVES,
        "low_flow_takes": LOW_FLOW_TAKES,
        "catchment_usage_rollup": CATCHMENT_USAGE_ROLLUP,
        "usage_revisions": USAGE_REVISIONS,
        "scenario_comparison": SCENARIO_COMPARISON,
        "naturalisation": NATURAL_FLOW,
        "naturalisation_rerun": NATURAL_FLOW,
    }
