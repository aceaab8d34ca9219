"""Match each trip's GPS fixes to the most likely road path.

Implements hidden Markov model (HMM) map matching based on Newson and Krumm (2009). The hidden state
of a fix is either a nearby road segment or off-road. Emission costs penalize distance from the
segment, and transition costs penalize indirect paths. Consecutive matched fixes are then connected
by the shortest path, across any reporting gap, GPS spike or detour, regardless of its length.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from waylake.functions.geo import KM_PER_DEGREE, POSITION, distance_km
from waylake.operators.frames import with_pushdown_barrier
from waylake.operators.ordering import Ordering
from waylake.operators.proximity import radius_join
from waylake.operators.shortest_ways import ENDS, WayFinder
from waylake.operators.viterbi import cheapest_states, tie_break
from waylake.plans.roads.crowded_fixes import CROWD, viable_states
from waylake.plans.roads.network import road_edges
from waylake.plans.trips.episodes import with_spike_flag
from waylake.plans.trips.tracks import Tracks
from waylake.schemas import FIX_KEY, TRACK_ORDER
from waylake.scratch import materialize, materialize_with_metrics
from waylake.settings import IntSetting

# Emission cost of an off-road fix, and total transition cost of leaving and rejoining the network.
OFF_ROAD_COST, EXCURSION_COST = 0.6, 1.0

# Maximum cost of an on-road transition, reached when the road distance is twice the great-circle
# distance plus 1 km.
WINDING_COST = 0.3

# Emission cost is quadratic in a fix's offset from the segment. At this offset it equals the cost
# of going off-road for a single fix, so segments farther away can never be optimal.
SNAP_KM = 0.1

# Fixes with more candidates than this have them pruned before decoding. Does not affect the result.
CANDIDATE_PRUNING_THRESHOLD = IntSetting("spark.waylake.fewOptions", 8)

_FROM = ("from_lat", "from_lon")
_TO = ("to_lat", "to_lon")
_STEP_KEY = ["trip_id", "position"]


def _lon_offset_from_start(lon: str) -> str:
    return f"(pmod({lon} - from_lon + 180, 360) - 180)"


def _offset_cost(offset_km: Column) -> Column:
    return (offset_km / SNAP_KM) ** 2 * (OFF_ROAD_COST + EXCURSION_COST)


def _prune_candidates(candidates: Column, min_offset_km: Column) -> Column:
    """Drop candidates whose extra emission cost exceeds the maximum saving on both transitions."""
    max_cost = _offset_cost(min_offset_km) + 2 * WINDING_COST
    return F.filter(
        candidates, lambda candidate: _offset_cost(candidate["offset_km"]) <= max_cost
    )


def _find_candidates(fixes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``options`` per fix near a road: each segment's nearest endpoint and ``offset_km``."""
    samples = edges.withColumn(
        "post", explode(sequence(lit(1), ceil(col("km") / SNAP_KM)))
    )
    fraction = f"(post - 0.5D) / greatest(ceil(km / {SNAP_KM}D), 1)"
    samples = samples.selectExpr(
        *ENDS,
        f"from_lat + {fraction} * (to_lat - from_lat) AS lat",
        f"from_lon + {fraction} * {_lon_offset_from_start('to_lon')} AS lon",
    )
    planar_coords = {
        "fix_x": f"{_lon_offset_from_start('longitude')} * cos(radians(latitude))",
        "fix_y": "latitude - from_lat",
        "end_x": f"{_lon_offset_from_start('to_lon')} * cos(radians(latitude))",
        "end_y": "to_lat - from_lat",
    }
    projection = (
        "try_divide(fix_x * end_x + fix_y * end_y, end_x * end_x + end_y * end_y)"
    )
    return (
        radius_join(
            fixes, POSITION, samples, ("lat", "lon"), math.hypot(SNAP_KM, SNAP_KM)
        )
        .withColumns({name: expr(value) for name, value in planar_coords.items()})
        .withColumn("along", expr(f"least(greatest({projection}, 0), 1)"))
        .selectExpr(
            *FIX_KEY,
            "if(along > 0.5, to_lon, from_lon) AS lon",
            "if(along > 0.5, to_lat, from_lat) AS lat",
            f"hypot(fix_x - along * end_x, fix_y - along * end_y) * {KM_PER_DEGREE}D AS offset_km",
        )
        .where(col("offset_km") <= SNAP_KM)
        .repartition(*FIX_KEY)
        .groupBy(*FIX_KEY, "lon", "lat")
        .agg(F.min("offset_km").alias("offset_km"))
        .groupBy(*FIX_KEY)
        .agg(
            expr("sort_array(collect_list(struct(lon, lat, offset_km))) AS options"),
            F.min("offset_km").alias("least_km"),
        )
        .select(
            *FIX_KEY,
            _prune_candidates(col("options"), col("least_km")).alias("options"),
        )
    )


def _prune_dense_fixes(
    fixes: DataFrame, order: Ordering, finder: WayFinder, is_dense: Column
) -> DataFrame:
    """For fixes with many candidates, keep only those that can be on the trip's optimal path."""
    flagged = order.lead(
        fixes.withColumn("is_crowded", is_dense), precedes="is_crowded"
    )
    flagged = order.max_before(flagged, calm=when(~col("is_crowded"), col("position")))
    # A run of dense fixes is keyed by the preceding position. A single fix can border two runs.
    run_ids = """array_compact(array(
        if(is_crowded OR calm < position - 1, calm, NULL),
        if(precedes AND NOT is_crowded, position, NULL)))"""
    run_members = materialize(
        flagged.fillna(-1, ["calm"]).selectExpr(
            *_STEP_KEY, "is_crowded", "options", f"explode({run_ids}) AS crowd"
        )
    )
    emission_cost = coalesce(_offset_cost(col("option.offset_km")), lit(OFF_ROAD_COST))
    states = (
        run_members.selectExpr(
            "*", "posexplode(concat(array(NULL), options)) AS (state, option)"
        )
        .withColumn("own", emission_cost + tie_break("trip_id", col("state")))
        .select(
            *CROWD, "position", "is_crowded", "state", "own", "option.lon", "option.lat"
        )
    )
    viable = viable_states(states, finder, EXCURSION_COST / 2, WINDING_COST)
    pruned = "filter(options, (option, at) -> coalesce(array_contains(viable, at + 1), true))"
    return (
        fixes.join(viable, _STEP_KEY, "left")
        .withColumn("options", expr(pruned))
        .drop("viable")
    )


def _build_observations(
    tracks: Tracks, edges: DataFrame, finder: WayFinder
) -> DataFrame:
    """Return each fix's trip ``position``, its ``options`` and the previous fix's (``earlier``)."""
    inliers = with_spike_flag(tracks).where("NOT is_spike").select(*FIX_KEY, *POSITION)
    fixes = tracks.fixes.select(*FIX_KEY).join(
        _find_candidates(inliers, edges), list(FIX_KEY), "left"
    )
    is_dense = size("options") > CANDIDATE_PRUNING_THRESHOLD.get(edges.sparkSession)
    fixes, metrics = materialize_with_metrics(
        tracks.order.number(
            _materialize_if_skewed(fixes, tracks.order), "fix_no"
        ).selectExpr(
            *FIX_KEY, "fix_no - 1 AS position", "coalesce(options, array()) AS options"
        ),
        crowded=count_if(is_dense),
    )
    if metrics["crowded"]:
        fixes = _materialize_if_skewed(
            _prune_dense_fixes(fixes, tracks.order, finder, is_dense), tracks.order
        )
    return tracks.order.lag(fixes, earlier="options").selectExpr(
        *FIX_KEY, "position", "options", "coalesce(earlier, array()) AS earlier"
    )


def _materialize_if_skewed(fixes: DataFrame, order: Ordering) -> DataFrame:
    """Materialize ``fixes`` if the ordering has hot keys, since it then reads its input twice."""
    return materialize(fixes) if order.has_hot_keys else fixes


def _step_costs() -> Column:
    """Build a fix's ``costs[to][from]`` matrix. State 0 is off-road; the rest are candidates.

    ``hops`` holds the on-road transition costs, flattened by target and then source candidate.
    """
    switch_cost = EXCURSION_COST / 2
    num_sources = size("earlier")

    def build_cost_row(candidate: Column, index: Column) -> Column:
        road_costs = F.slice(
            coalesce("hops", array()), index * num_sources + 1, num_sources
        )
        emission_cost = _offset_cost(candidate["offset_km"])
        return transform(
            array_prepend(road_costs, switch_cost), lambda cost: emission_cost + cost
        )

    exit_costs = array_repeat(lit(OFF_ROAD_COST + switch_cost), num_sources)
    return concat(
        array(array_prepend(exit_costs, OFF_ROAD_COST)),
        transform("options", build_cost_row),
    )


def _select_matches(
    observations: DataFrame, finder: WayFinder, window: int
) -> DataFrame:
    """Run Viterbi decoding to select each fix's ``match``, which is null for off-road fixes."""
    transitions = (
        observations.select("*", posexplode("earlier").alias("start", "a"))
        .select("*", posexplode("options").alias("to", "b"))
        .select(*_STEP_KEY, "start", "to", "a.lon", "a.lat", "b.lon", "b.lat")
        .toDF(*_STEP_KEY, "start", "to", *ENDS)
    )
    direct_km = distance_km(_FROM, _TO)
    path_queries = (
        transitions.select(*ENDS).distinct().withColumn("limit_km", 2 * direct_km + 1)
    )
    detour_ratio = least((col("km") - direct_km) / (direct_km + 1), lit(1.0))
    transition_costs = (
        transitions.join(finder.distances(path_queries), list(ENDS), "left")
        .withColumn("cost", WINDING_COST * detour_ratio)
        .groupBy(*_STEP_KEY)
        .agg(expr("sort_array(collect_list(struct(to, start, cost))).cost AS hops"))
    )
    steps = observations.join(transition_costs, _STEP_KEY, "left").withColumn(
        "costs", _step_costs()
    )
    decoded = observations.join(cheapest_states(steps, "trip_id", window), _STEP_KEY)
    return decoded.select(*FIX_KEY, expr("get(options, state - 1) AS match"))


def _build_path_segments(
    matched: DataFrame, order: Ordering, finder: WayFinder
) -> DataFrame:
    """Return the road ``points`` leading to each matched fix; ``opens`` flags a new path."""
    endpoint_cols = "previous.lon", "previous.lat", "match.lon", "match.lat"
    legs = materialize(
        order.lag(matched, previous="match")
        .select(*FIX_KEY, "match.offset_km", *endpoint_cols)
        .toDF(*FIX_KEY, "offset_km", *ENDS)
    )
    path_queries = legs.select(*ENDS).dropna().distinct()
    paths = finder.ways(path_queries.withColumn("limit_km", lit(math.inf)))
    path_tail = "slice(arrays_zip(lons, lats), 2, size(lons))"
    return with_pushdown_barrier(
        legs.join(paths, list(ENDS), "left"),
        opens=isnull("km"),
        points=expr(
            f"coalesce({path_tail}, array(struct(to_lon AS lons, to_lat AS lats)))"
        ),
    ).select(*FIX_KEY, "offset_km", "opens", "points")


def match_tracks(tracks: Tracks, routes: DataFrame, window: int = 64) -> DataFrame:
    """Return one row per road point on each trip's matched path, plus one per unmatched fix.

    ``point_no`` starts at 1, and consecutive points within a ``path_no`` are connected by a road.
    A new path starts only when the network has no route between two consecutive matched fixes.
    ``progress_pct`` and ``event_time`` identify the fix that a point leads to. ``status`` is:

    - ``matched`` for the point a fix snaps to, with the fix's ``offset_km`` from its segment,
    - ``passed`` for intermediate points,
    - ``off_road`` for an unmatched fix, whose point and path columns are null.

    ``window`` is the number of fixes that a task decodes at once, and does not affect the result.
    """
    tracks = tracks.stored()
    edges = materialize(road_edges(routes))
    finder = WayFinder.of(edges)
    observations = materialize(_build_observations(tracks, edges, finder))
    decoded = materialize(_select_matches(observations, finder, window))
    segments = _build_path_segments(
        decoded.where("match IS NOT NULL"), tracks.order, finder
    )
    segments = tracks.order.running_sum(
        segments.withColumn("length", size("points")),
        path_no=col("opens").cast("int"),
        so_far="length",
    )
    on_road = segments.select("*", posexplode("points")).selectExpr(
        "trip_id",
        "path_no",
        "so_far - length + pos + 1 AS point_no",
        "col.lons AS lon",
        "col.lats AS lat",
        *TRACK_ORDER,
        "if(pos = length - 1, offset_km, NULL) AS offset_km",
        "if(pos = length - 1, 'matched', 'passed') AS status",
    )
    off_road = decoded.where("match IS NULL").select(
        *FIX_KEY, lit("off_road").alias("status")
    )
    return on_road.unionByName(off_road, allowMissingColumns=True)
