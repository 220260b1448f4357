"""H3 hexagonal grid cells as native Spark column expressions.

Implements the public H3 indexing scheme (Uber, Apache-2.0 licensed
specification): an icosahedron with a gnomonic projection per face, an
aperture-7 hexagon hierarchy alternating Class II / Class III orientation,
122 resolution-0 base cells, and 64-bit cell ids written as 15 lower-case
hex characters.

Indexing runs in Spark tasks as an Arrow-batched pandas UDF over NumPy
arrays (one vectorised pass per batch: face choice, gnomonic projection,
hexagon rounding, the aperture-7 walk and the base-cell lookup). Hex
labelling, joins and aggregations on the resulting ids stay in the JVM.

Constants that must equal the H3 specification are listed below in plain
form. The 540-entry (face, i, j, k) -> (base cell, rotation) lookup is not
transcribed; it is derived at import time from the face geometry and the
base-cell table by unfolding neighbouring faces across their shared edges.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.session import ship_package

# --------------------------------------------------------------------------- constants

# Centres of the 20 icosahedron faces as (latitude, longitude) in radians.
FACE_CENTER = [
    (0.803582649718989942, 1.248397419617396099),
    (1.307747883455638156, 2.536945009877921159),
    (1.054751253523952054, -1.347517358900396623),
    (0.600191595538186799, -0.450603909469755746),
    (0.491715428198773866, 0.401988202911306943),
    (0.172745327415618701, 1.678146885280433686),
    (0.605929321571350690, 2.953923329812411617),
    (0.427370518328979641, -1.888876200336285401),
    (-0.079066118549212831, -0.733429513380867741),
    (-0.230961644455383637, 0.506495587332349035),
    (0.079066118549212831, 2.408163140208925497),
    (0.230961644455383637, -2.635097066257444203),
    (-0.172745327415618701, -1.463445768309359553),
    (-0.605929321571350690, -0.187669323777381622),
    (-0.427370518328979641, 1.252716453253507838),
    (-0.600191595538186799, 2.690988744120037492),
    (-0.491715428198773866, -2.739604450678486295),
    (-1.054751253523952054, 1.794075294689396615),
    (-1.307747883455638156, -0.604647643711872080),
    (-0.803582649718989942, -1.893195233972397139),
]

# Azimuth (radians, clockwise from north) of each face's Class II i-axis,
# seen from the face centre; the j and k axes follow at -120 and -240 degrees.
FACE_I_AXIS_AZIMUTH = [
    5.619958268523939882,
    5.760339081714187279,
    0.780213654393430055,
    0.430469363979999913,
    6.130269123335111400,
    2.692877706530642877,
    2.982963003477243874,
    3.532912002790141181,
    3.494305004259568154,
    3.003214169499538391,
    5.930472956509811562,
    0.138378484090254847,
    0.448714947059150361,
    0.158629650112549365,
    5.891865957979238535,
    2.711123289609793325,
    3.294508837434268316,
    2.361378999196363184,
    3.664438879055192436,
    3.804819692245439833,
]

RES0_U_GNOMONIC = 0.38196601125010500003  # resolution-0 unit length on the gnomonic plane
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389  # Class III rotation
SQRT7 = 2.6457513110645905905016157536392604257102
SIN60 = 0.8660254037844386467637231707529361834714
EPSILON = 1e-16

# Base cells 0..121: home face, (i, j, k) on that face at resolution 0,
# pentagon flag, and for pentagons the two faces whose rotation is clockwise-offset
# (-1 when none).
BASE_CELLS = [
    (1, 1, 0, 0, 0, -1, -1), (2, 1, 1, 0, 0, -1, -1), (1, 0, 0, 0, 0, -1, -1),
    (2, 1, 0, 0, 0, -1, -1), (0, 2, 0, 0, 1, -1, -1), (1, 1, 1, 0, 0, -1, -1),
    (1, 0, 0, 1, 0, -1, -1), (2, 0, 0, 0, 0, -1, -1), (0, 1, 0, 0, 0, -1, -1),
    (2, 0, 1, 0, 0, -1, -1), (1, 0, 1, 0, 0, -1, -1), (1, 0, 1, 1, 0, -1, -1),
    (3, 1, 0, 0, 0, -1, -1), (3, 1, 1, 0, 0, -1, -1), (11, 2, 0, 0, 1, 2, 6),
    (4, 1, 0, 0, 0, -1, -1), (0, 0, 0, 0, 0, -1, -1), (6, 0, 1, 0, 0, -1, -1),
    (0, 0, 0, 1, 0, -1, -1), (2, 0, 1, 1, 0, -1, -1), (7, 0, 0, 1, 0, -1, -1),
    (2, 0, 0, 1, 0, -1, -1), (0, 1, 1, 0, 0, -1, -1), (6, 0, 0, 1, 0, -1, -1),
    (10, 2, 0, 0, 1, 1, 5), (6, 0, 0, 0, 0, -1, -1), (3, 0, 0, 0, 0, -1, -1),
    (11, 1, 0, 0, 0, -1, -1), (4, 1, 1, 0, 0, -1, -1), (3, 0, 1, 0, 0, -1, -1),
    (0, 0, 1, 1, 0, -1, -1), (4, 0, 0, 0, 0, -1, -1), (5, 0, 1, 0, 0, -1, -1),
    (0, 0, 1, 0, 0, -1, -1), (7, 0, 1, 0, 0, -1, -1), (11, 1, 1, 0, 0, -1, -1),
    (7, 0, 0, 0, 0, -1, -1), (10, 1, 0, 0, 0, -1, -1), (12, 2, 0, 0, 1, 3, 7),
    (6, 1, 0, 1, 0, -1, -1), (7, 1, 0, 1, 0, -1, -1), (4, 0, 0, 1, 0, -1, -1),
    (3, 0, 0, 1, 0, -1, -1), (3, 0, 1, 1, 0, -1, -1), (4, 0, 1, 0, 0, -1, -1),
    (6, 1, 0, 0, 0, -1, -1), (11, 0, 0, 0, 0, -1, -1), (8, 0, 0, 1, 0, -1, -1),
    (5, 0, 0, 1, 0, -1, -1), (14, 2, 0, 0, 1, 0, 9), (5, 0, 0, 0, 0, -1, -1),
    (12, 1, 0, 0, 0, -1, -1), (10, 1, 1, 0, 0, -1, -1), (4, 0, 1, 1, 0, -1, -1),
    (12, 1, 1, 0, 0, -1, -1), (7, 1, 0, 0, 0, -1, -1), (11, 0, 1, 0, 0, -1, -1),
    (10, 0, 0, 0, 0, -1, -1), (13, 2, 0, 0, 1, 4, 8), (10, 0, 0, 1, 0, -1, -1),
    (11, 0, 0, 1, 0, -1, -1), (9, 0, 1, 0, 0, -1, -1), (8, 0, 1, 0, 0, -1, -1),
    (6, 2, 0, 0, 1, 11, 15), (8, 0, 0, 0, 0, -1, -1), (9, 0, 0, 1, 0, -1, -1),
    (14, 1, 0, 0, 0, -1, -1), (5, 1, 0, 1, 0, -1, -1), (16, 0, 1, 1, 0, -1, -1),
    (8, 1, 0, 1, 0, -1, -1), (5, 1, 0, 0, 0, -1, -1), (12, 0, 0, 0, 0, -1, -1),
    (7, 2, 0, 0, 1, 12, 16), (12, 0, 1, 0, 0, -1, -1), (10, 0, 1, 0, 0, -1, -1),
    (9, 0, 0, 0, 0, -1, -1), (13, 1, 0, 0, 0, -1, -1), (16, 0, 0, 1, 0, -1, -1),
    (15, 0, 1, 1, 0, -1, -1), (15, 0, 1, 0, 0, -1, -1), (16, 0, 1, 0, 0, -1, -1),
    (14, 1, 1, 0, 0, -1, -1), (13, 1, 1, 0, 0, -1, -1), (5, 2, 0, 0, 1, 10, 17),
    (8, 1, 0, 0, 0, -1, -1), (14, 0, 0, 0, 0, -1, -1), (9, 1, 0, 1, 0, -1, -1),
    (14, 0, 0, 1, 0, -1, -1), (19, 0, 0, 1, 0, -1, -1), (12, 0, 0, 1, 0, -1, -1),
    (16, 0, 0, 0, 0, -1, -1), (19, 0, 1, 1, 0, -1, -1), (15, 0, 0, 1, 0, -1, -1),
    (16, 1, 0, 1, 0, -1, -1), (9, 1, 0, 0, 0, -1, -1), (15, 0, 0, 0, 0, -1, -1),
    (13, 0, 0, 0, 0, -1, -1), (8, 2, 0, 0, 1, 13, 19), (13, 0, 1, 0, 0, -1, -1),
    (19, 1, 0, 1, 0, -1, -1), (17, 0, 1, 0, 0, -1, -1), (14, 0, 1, 0, 0, -1, -1),
    (17, 0, 1, 1, 0, -1, -1), (19, 0, 1, 0, 0, -1, -1), (13, 0, 0, 1, 0, -1, -1),
    (19, 0, 0, 0, 0, -1, -1), (16, 1, 0, 0, 0, -1, -1), (9, 2, 0, 0, 1, 14, 18),
    (15, 1, 0, 1, 0, -1, -1), (15, 1, 0, 0, 0, -1, -1), (18, 0, 1, 1, 0, -1, -1),
    (18, 0, 0, 1, 0, -1, -1), (17, 0, 0, 1, 0, -1, -1), (19, 1, 0, 0, 0, -1, -1),
    (18, 1, 0, 1, 0, -1, -1), (18, 0, 1, 0, 0, -1, -1), (17, 0, 0, 0, 0, -1, -1),
    (18, 2, 0, 0, 1, -1, -1), (17, 1, 0, 0, 0, -1, -1), (18, 0, 0, 0, 0, -1, -1),
    (17, 1, 0, 1, 0, -1, -1), (18, 1, 0, 0, 0, -1, -1),
]

# Digit directions 1..6 in counter-clockwise order: K, IK, I, IJ, J, JK.
CCW_DIGIT_CYCLE = [1, 5, 4, 6, 2, 3]
K_DIGIT = 1

# --------------------------------------------------------------------------- plain geometry
# Scalar helpers used to derive lookup tables at import time (and by tests).


def _pos_angle(a: float) -> float:
    t = a + 2 * math.pi if a < 0 else a
    return t - 2 * math.pi if t >= 2 * math.pi else t


def _azimuth(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    return math.atan2(
        math.cos(lat2) * math.sin(lng2 - lng1),
        math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(lat2) * math.cos(lng2 - lng1),
    )


def _az_distance(lat1: float, lng1: float, az: float, dist: float) -> tuple[float, float]:
    if dist < EPSILON:
        return lat1, lng1
    az = _pos_angle(az)
    sinlat = math.sin(lat1) * math.cos(dist) + math.cos(lat1) * math.sin(dist) * math.cos(az)
    lat = math.asin(max(-1.0, min(1.0, sinlat)))
    if abs(lat - math.pi / 2) < EPSILON:
        return math.pi / 2, 0.0
    if abs(lat + math.pi / 2) < EPSILON:
        return -math.pi / 2, 0.0
    sinlng = math.sin(az) * math.sin(dist) / math.cos(lat)
    coslng = (math.cos(dist) - math.sin(lat1) * math.sin(lat)) / math.cos(lat1) / math.cos(lat)
    sinlng, coslng = max(-1.0, min(1.0, sinlng)), max(-1.0, min(1.0, coslng))
    lng = lng1 + math.atan2(sinlng, coslng)
    while lng > math.pi:
        lng -= 2 * math.pi
    while lng < -math.pi:
        lng += 2 * math.pi
    return lat, lng


def _ijk_to_hex2d(i: int, j: int, k: int) -> tuple[float, float]:
    i2, j2 = i - k, j - k
    return i2 - 0.5 * j2, j2 * SIN60


def _hex2d_to_geo0(x: float, y: float, face: int) -> tuple[float, float]:
    """Resolution-0 hex2d coordinates on a face to (lat, lng) radians."""
    r = math.hypot(x, y)
    lat0, lng0 = FACE_CENTER[face]
    if r < EPSILON:
        return lat0, lng0
    theta = math.atan2(y, x)
    r = math.atan(r * RES0_U_GNOMONIC)
    theta = _pos_angle(FACE_I_AXIS_AZIMUTH[face] - _pos_angle(theta))
    return _az_distance(lat0, lng0, theta, r)


def _geo_to_hex2d0(lat: float, lng: float, face: int) -> tuple[float, float]:
    """Gnomonic position of a point on a given face's resolution-0 plane."""
    lat0, lng0 = FACE_CENTER[face]
    c = math.sin(lat0) * math.sin(lat) + math.cos(lat0) * math.cos(lat) * math.cos(lng - lng0)
    r = math.acos(max(-1.0, min(1.0, c)))
    if r < EPSILON:
        return 0.0, 0.0
    theta = _pos_angle(FACE_I_AXIS_AZIMUTH[face] - _pos_angle(_azimuth(lat0, lng0, lat, lng)))
    r = math.tan(r) / RES0_U_GNOMONIC
    return r * math.cos(theta), r * math.sin(theta)


def _unit(lat: float, lng: float) -> tuple[float, float, float]:
    return (math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat))


def _angle(a, b) -> float:
    d = sum(x * y for x, y in zip(a, b))
    return math.acos(max(-1.0, min(1.0, d)))


def _derive_face_tables():
    """(face, i, j, k) -> (base cell, ccw rotations), derived by unfolding faces.

    Two faces sharing an edge map that edge to a straight line in both planes;
    the angle between its directions in the two planes is the exact rotation
    between their coordinate frames. Faces that share only a vertex are
    related through their single common neighbour (the short way round).
    """
    centers = [_unit(*c) for c in FACE_CENTER]
    adjacency = {
        f: [g for g in range(20) if g != f and abs(math.degrees(_angle(centers[f], centers[g])) - 41.81) < 0.1]
        for f in range(20)
    }
    # icosahedron vertices: the resolution-0 ijk (2,0,0), (0,2,0), (0,0,2) of every face
    def vertex_points(f):
        return [
            _unit(*_hex2d_to_geo0(*_ijk_to_hex2d(*v), f)) for v in ((2, 0, 0), (0, 2, 0), (0, 0, 2))
        ]

    verts = {f: vertex_points(f) for f in range(20)}

    def shared_edge(f, g):
        out = [p for p in verts[f] if any(_angle(p, q) < 1e-6 for q in verts[g])]
        return out[0], out[1]

    def rotation(f, g):
        a, b = shared_edge(f, g)
        fa, fb = _geo_to_hex2d0(*_latlng(a), f), _geo_to_hex2d0(*_latlng(b), f)
        ga, gb = _geo_to_hex2d0(*_latlng(a), g), _geo_to_hex2d0(*_latlng(b), g)
        af = math.atan2(fb[1] - fa[1], fb[0] - fa[0])
        ag = math.atan2(gb[1] - ga[1], gb[0] - ga[0])
        return int(round(math.degrees(ag - af) / 60.0)) % 6

    rot = {(f, g): rotation(f, g) for f in range(20) for g in adjacency[f]}
    bc_centers = [
        _unit(*_hex2d_to_geo0(*_ijk_to_hex2d(i, j, k), face))
        for face, i, j, k, *_ in BASE_CELLS
    ]
    table = {}
    for f in range(20):
        for i in range(3):
            for j in range(3):
                for k in range(3):
                    p = _unit(*_hex2d_to_geo0(*_ijk_to_hex2d(i, j, k), f))
                    bc = min(range(122), key=lambda b: _angle(p, bc_centers[b]))
                    home = BASE_CELLS[bc][0]
                    if home == f:
                        r = 0
                    elif home in adjacency[f]:
                        r = rot[(f, home)]
                    else:
                        mids = [m for m in adjacency[f] if m in adjacency[home]]
                        m = min(mids, key=lambda m: _angle(p, centers[m]))
                        r = (rot[(f, m)] + rot[(m, home)]) % 6
                    table[(f, i, j, k)] = (bc, r)
    # Pentagons: five faces meet at the vertex, so the flat unfolding leaves a
    # 60-degree gap (the deleted K sector) beside the home face's i-j edge.
    # Faces whose short unfolding path crosses that gap are corrected:
    # - polar pentagons (no clockwise-offset faces): the two faces on the gap
    #   side are unfolded the long way round (one step less);
    # - other pentagons: the clockwise-offset face two steps from home turns one
    #   step further (its neighbour on the gap side is handled by the offset rule).
    for bc, (home, _i, _j, _k, is_pent, cw1, cw2) in enumerate(BASE_CELLS):
        if not is_pent:
            continue
        vertex = verts[home][0]
        ring = [f for f in range(20) if any(_angle(v, vertex) < 1e-6 for v in verts[f])]
        entries = [key for key, (b, _r) in table.items() if b == bc and key[0] != home]
        if cw1 < 0:
            j_vertex = verts[home][1]
            gap1 = next(
                g for g in adjacency[home]
                if g in ring and any(_angle(v, j_vertex) < 1e-6 for v in verts[g])
            )
            gap2 = next(g for g in adjacency[gap1] if g in ring and g != home)
            fix = {gap1: -1, gap2: -1}
        else:
            fix = {f: 1 for f in (cw1, cw2) if f not in adjacency[home]}
        for key in entries:
            if key[0] in fix:
                b, r = table[key]
                table[key] = (b, (r + fix[key[0]]) % 6)
    return table


def _latlng(p):
    x, y, z = p
    return math.asin(max(-1.0, min(1.0, z))), math.atan2(y, x)


FACE_IJK_BASE_CELL = _derive_face_tables()


def _rotate_ccw(digit: int, n: int) -> int:
    if digit == 0:
        return 0
    return CCW_DIGIT_CYCLE[(CCW_DIGIT_CYCLE.index(digit) + n) % 6]


def _pentagon_total_rotation(leading: int, n_rots: int, cw_offset: bool) -> int:
    """Total ccw rotation applied to a pentagon cell's digits.

    First a leading K digit (the deleted sub-sequence) is rotated out, clockwise
    on clockwise-offset faces; then each of the n_rots ccw steps rotates once
    more whenever the leading digit lands on K.
    """
    total = 0
    lead = leading
    if lead == K_DIGIT:
        step = 5 if cw_offset else 1
        lead = _rotate_ccw(lead, step)
        total += step
    for _ in range(n_rots):
        lead = _rotate_ccw(lead, 1)
        total += 1
        if lead == K_DIGIT:
            lead = _rotate_ccw(lead, 1)
            total += 1
    return total % 6


# --------------------------------------------------------------------------- lookup arrays

_FACE_LAT = np.array([c[0] for c in FACE_CENTER])
_FACE_LNG = np.array([c[1] for c in FACE_CENTER])
_FACE_AZ = np.array(FACE_I_AXIS_AZIMUTH)
_FACE_XYZ = np.array([_unit(*c) for c in FACE_CENTER])
_FACE_IDX = [(f, i, j, k) for f in range(20) for i in range(3) for j in range(3) for k in range(3)]
_LOOKUP_BC = np.array([FACE_IJK_BASE_CELL[t][0] for t in _FACE_IDX], dtype=np.int64)
_LOOKUP_ROT = np.array([FACE_IJK_BASE_CELL[t][1] for t in _FACE_IDX], dtype=np.int64)
_IS_PENT = np.array([b[4] for b in BASE_CELLS], dtype=bool)
_CW1 = np.array([b[5] for b in BASE_CELLS], dtype=np.int64)
_CW2 = np.array([b[6] for b in BASE_CELLS], dtype=np.int64)
# digit rotation: [n, digit] -> rotated digit
_ROT_DIGIT = np.array([[_rotate_ccw(d, n) for d in range(7)] for n in range(6)], dtype=np.int64)
# pentagon: [cw, n_rots, leading digit] -> total ccw rotation
_PENT_ROT = np.array(
    [[[_pentagon_total_rotation(lead, n, bool(cw)) for lead in range(7)] for n in range(6)] for cw in range(2)],
    dtype=np.int64,
)


def _pos_angle_np(a: np.ndarray) -> np.ndarray:
    t = np.where(a < 0, a + 2 * math.pi, a)
    return np.where(t >= 2 * math.pi, t - 2 * math.pi, t)


def _lround(x: np.ndarray) -> np.ndarray:
    """Round half away from zero, as C's lround."""
    return (np.sign(x) * np.floor(np.abs(x) + 0.5)).astype(np.int64)


def _normalize_np(i, j, k):
    m = np.minimum(np.minimum(i, j), k)
    return i - m, j - m, k - m


def _point_ijk_np(lat_deg: np.ndarray, lng_deg: np.ndarray, res: int):
    """(valid, face, i, j, k) of the hexagon containing each point on its closest face."""
    valid = (
        np.isfinite(lat_deg) & np.isfinite(lng_deg)
        & (lat_deg >= -90) & (lat_deg <= 90) & (lng_deg >= -180) & (lng_deg <= 180)
    )
    la = np.radians(np.where(valid, lat_deg, 0.0))
    ln = np.radians(np.where(valid, lng_deg, 0.0))
    cl = np.cos(la)
    pts = np.stack([np.cos(ln) * cl, np.sin(ln) * cl, np.sin(la)], axis=1)
    sqd_all = ((pts[:, None, :] - _FACE_XYZ[None, :, :]) ** 2).sum(axis=2)
    face = np.argmin(sqd_all, axis=1)
    sqd = sqd_all[np.arange(len(face)), face]
    r = np.arccos(np.clip(1 - sqd / 2, -1.0, 1.0))
    flat, flng = _FACE_LAT[face], _FACE_LNG[face]
    az = np.arctan2(
        np.cos(la) * np.sin(ln - flng),
        np.cos(flat) * np.sin(la) - np.sin(flat) * np.cos(la) * np.cos(ln - flng),
    )
    theta = _pos_angle_np(_FACE_AZ[face] - _pos_angle_np(az))
    if res % 2 == 1:
        theta = _pos_angle_np(theta - AP7_ROT_RADS)
    small = r < EPSILON
    r = np.tan(r) / RES0_U_GNOMONIC
    for _ in range(res):
        r = r * SQRT7
    vx = np.where(small, 0.0, r * np.cos(theta))
    vy = np.where(small, 0.0, r * np.sin(theta))
    # round the hex2d position to the containing hexagon
    a1, a2 = np.abs(vx), np.abs(vy)
    x2 = a2 / SIN60
    x1 = a1 + x2 / 2.0
    m1, m2 = np.floor(x1).astype(np.int64), np.floor(x2).astype(np.int64)
    r1, r2 = x1 - m1, x2 - m2
    lt_half, lt_third, lt_2third = r1 < 0.5, r1 < 1.0 / 3.0, r1 < 2.0 / 3.0
    i = np.where(
        lt_half,
        np.where(lt_third, m1, np.where(((1.0 - r1) <= r2) & (r2 < 2.0 * r1), m1 + 1, m1)),
        np.where(lt_2third, np.where(((2.0 * r1 - 1.0) < r2) & (r2 < (1.0 - r1)), m1, m1 + 1), m1 + 1),
    )
    j = np.where(
        lt_half & lt_third,
        np.where(r2 < (1.0 + r1) / 2.0, m2, m2 + 1),
        np.where(lt_2third, np.where(r2 < (1.0 - r1), m2, m2 + 1), np.where(r2 < r1 / 2.0, m2, m2 + 1)),
    )
    even = (j % 2) == 0
    folded = np.where(even, i - 2 * (i - j // 2), i - (2 * (i - (j + 1) // 2) + 1))
    i = np.where(vx < 0, folded, i)
    i = np.where(vy < 0, i - (2 * j + 1) // 2, i)
    j = np.where(vy < 0, -j, j)
    i, j, k = _normalize_np(i, j, np.zeros_like(i))
    return valid, face, i, j, k


def _ijk_to_cell_np(face, i, j, k, res: int) -> np.ndarray:
    """Cell ids (int64) from hexagon coordinates on a face; -1 when off the lookup range."""
    digits = []
    for r in range(res - 1, -1, -1):
        ii, jj = i - k, j - k
        if (r + 1) % 2 == 1:  # Class III child: parent via counter-clockwise aperture 7
            pi, pj = _lround((3 * ii - jj) / 7.0), _lround((ii + 2 * jj) / 7.0)
        else:
            pi, pj = _lround((2 * ii + jj) / 7.0), _lround((3 * jj - ii) / 7.0)
        pi, pj, pk = _normalize_np(pi, pj, np.zeros_like(pi))
        if (r + 1) % 2 == 1:
            ci, cj, ck = 3 * pi + pj, 3 * pj + pk, pi + 3 * pk
        else:
            ci, cj, ck = 3 * pi + pk, pi + 3 * pj, pj + 3 * pk
        ci, cj, ck = _normalize_np(ci, cj, ck)
        di, dj, dk = _normalize_np(i - ci, j - cj, k - ck)
        digits.append(4 * di + 2 * dj + dk)
        i, j, k = pi, pj, pk
    digits = digits[::-1]  # resolution 1 first
    in_range = (i >= 0) & (j >= 0) & (k >= 0) & (i <= 2) & (j <= 2) & (k <= 2)
    idx = np.where(in_range, face * 27 + i * 9 + j * 3 + k, 0)
    bc, rot = _LOOKUP_BC[idx], _LOOKUP_ROT[idx]
    lead = np.zeros_like(bc)
    for d in reversed(digits):
        lead = np.where(d != 0, d, lead)
    cw = ((_CW1[bc] == face) | (_CW2[bc] == face)).astype(np.int64)
    total = np.where(_IS_PENT[bc], _PENT_ROT[cw, rot, lead], rot)
    cell = np.full(len(bc), (1 << 59) | (res << 52), dtype=np.int64) + (bc << 45)
    for r in range(1, 16):
        d = _ROT_DIGIT[total, digits[r - 1]] if r <= res else np.full(len(bc), 7, dtype=np.int64)
        cell = cell + (d << (3 * (15 - r)))
    return np.where(in_range, cell, -1)


def latlng_to_cell(lat_deg: np.ndarray, lng_deg: np.ndarray, res: int) -> np.ndarray:
    """H3 cell ids for arrays of points (degrees); -1 for missing or out-of-range points."""
    lat_deg = np.asarray(lat_deg, dtype=float)
    lng_deg = np.asarray(lng_deg, dtype=float)
    if lat_deg.size == 0:
        return np.zeros(0, dtype=np.int64)
    valid, face, i, j, k = _point_ijk_np(lat_deg, lng_deg, res)
    return np.where(valid, _ijk_to_cell_np(face, i, j, k, res), -1)


def _ijk_center_np(face, i, j, k, res: int):
    """Centre (lat, lng degrees) of hexagon (i, j, k) on a face's plane at ``res``."""
    x = (i - k) - 0.5 * (j - k)
    y = (j - k) * SIN60
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    scaled = r.astype(float)
    for _ in range(res):
        scaled = scaled / SQRT7
    dist = np.arctan(scaled * RES0_U_GNOMONIC)
    if res % 2 == 1:
        theta = _pos_angle_np(theta + AP7_ROT_RADS)
    az = _pos_angle_np(_FACE_AZ[face] - theta)
    lat1, lng1 = _FACE_LAT[face], _FACE_LNG[face]
    sinlat = np.sin(lat1) * np.cos(dist) + np.cos(lat1) * np.sin(dist) * np.cos(az)
    lat = np.arcsin(np.clip(sinlat, -1.0, 1.0))
    sinlng = np.sin(az) * np.sin(dist) / np.cos(lat)
    coslng = (np.cos(dist) - np.sin(lat1) * np.sin(lat)) / np.cos(lat1) / np.cos(lat)
    lng = lng1 + np.arctan2(np.clip(sinlng, -1.0, 1.0), np.clip(coslng, -1.0, 1.0))
    lng = np.where(lng > math.pi, lng - 2 * math.pi, np.where(lng < -math.pi, lng + 2 * math.pi, lng))
    small = r < EPSILON
    return np.degrees(np.where(small, lat1, lat)), np.degrees(np.where(small, lng1, lng))


def cell_center_of_point(lat_deg, lng_deg, res: int):
    """Centre of the cell containing each point (computed on the point's face plane)."""
    lat_deg = np.asarray(lat_deg, dtype=float)
    lng_deg = np.asarray(lng_deg, dtype=float)
    valid, face, i, j, k = _point_ijk_np(lat_deg, lng_deg, res)
    c_lat, c_lng = _ijk_center_np(face, i, j, k, res)
    return np.where(valid, c_lat, np.nan), np.where(valid, c_lng, np.nan), valid


# The cell itself and its six neighbours, as ijk offsets.
RING1_OFFSETS = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 1, 1), (1, 0, 1)]


def ring_cells_of_point(lat_deg, lng_deg, res: int) -> np.ndarray:
    """(n, 7) cell ids: the point's cell and the six unit steps around it on its face plane.

    Steps across face edges or around a pentagon resolve through the same
    base-cell lookup as any point lying there; around a pentagon one step
    repeats a neighbour.
    """
    lat_deg = np.asarray(lat_deg, dtype=float)
    lng_deg = np.asarray(lng_deg, dtype=float)
    valid, face, i, j, k = _point_ijk_np(lat_deg, lng_deg, res)
    out = []
    for a, b, c in RING1_OFFSETS:
        ni, nj, nk = _normalize_np(i + a, j + b, k + c)
        out.append(np.where(valid, _ijk_to_cell_np(face, ni, nj, nk, res), -1))
    return np.stack(out, axis=1) if len(lat_deg) else np.zeros((0, 7), dtype=np.int64)


# --------------------------------------------------------------------------- Spark columns


def _cell_udf(res: int):
    @F.pandas_udf(T.LongType())
    def cell_id(lat: pd.Series, lng: pd.Series) -> pd.Series:
        ids = latlng_to_cell(lat.to_numpy(dtype=float, na_value=np.nan), lng.to_numpy(dtype=float, na_value=np.nan), res)
        # nullable int64 built directly: ids exceed 2**53, so they must never pass through float
        return pd.Series(pd.arrays.IntegerArray(ids, ids < 0))

    # else Spark computes the cells again for every filter on them
    return cell_id.asNondeterministic()


def cell_label(cell_id: Column) -> Column:
    """Cell id as 15 lower-case hexadecimal characters."""
    return F.lower(F.hex(cell_id))


def cell_id_column(lat: Column, lng: Column, res: int) -> Column:
    """H3 cell id (bigint) containing (lat, lng) degrees; null when missing or out of range."""
    return _cell_udf(res)(lat, lng)


def with_cell_id(df: DataFrame, lat: str, lng: str, res: int, out: str) -> DataFrame:
    ship_package(df.sparkSession)
    return df.withColumn(out, cell_id_column(F.col(lat), F.col(lng), res))


def with_cell(df: DataFrame, lat: str, lng: str, res: int, out: str) -> DataFrame:
    """Adds the H3 cell containing (lat, lng) as its hexadecimal label."""
    ship_package(df.sparkSession)
    return df.withColumn(out, cell_label(cell_id_column(F.col(lat), F.col(lng), res)))


_CENTER = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])


def with_cell_center(df: DataFrame, lat: str, lng: str, res: int, out_lat: str, out_lng: str) -> DataFrame:
    """Adds the centre (degrees) of the cell containing each point."""
    ship_package(df.sparkSession)

    @F.pandas_udf(_CENTER)
    def center(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        c_lat, c_lng, valid = cell_center_of_point(
            a.to_numpy(dtype=float, na_value=np.nan), b.to_numpy(dtype=float, na_value=np.nan), res
        )
        return pd.DataFrame({"lat": np.where(valid, c_lat, np.nan), "lng": np.where(valid, c_lng, np.nan)})

    tmp = f"_{out_lat}_c"
    return (
        df.withColumn(tmp, center(F.col(lat), F.col(lng)))
        .withColumn(out_lat, F.col(f"{tmp}.lat"))
        .withColumn(out_lng, F.col(f"{tmp}.lng"))
        .drop(tmp)
    )


def with_ring_cells(df: DataFrame, lat: str, lng: str, res: int, out: str) -> DataFrame:
    """One row per cell within one grid step of the point's cell (seven, six at a pentagon)."""
    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def ring(a: pd.Series, b: pd.Series) -> pd.Series:
        ids = ring_cells_of_point(
            a.to_numpy(dtype=float, na_value=np.nan), b.to_numpy(dtype=float, na_value=np.nan), res
        )
        return pd.Series([[int(v) for v in row if v >= 0] for row in ids])

    tmp = f"_{out}_ring"
    exploded = df.withColumn(tmp, F.explode(ring(F.col(lat), F.col(lng))))
    return exploded.withColumn(out, cell_label(F.col(tmp))).drop(tmp).dropDuplicates([*df.columns, out])
