"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import datetime
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np

from airtally.schema import CSV_POSITIONS

# Matches one field: an optional quoted part (possibly unterminated) followed by unquoted text.
_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"?)?([^,\r\n]*)(,|\r?\n|\Z)')


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse CSV text into records without using the csv module."""
    records, record = [], []
    for match in _CSV_FIELD_PATTERN.finditer(text):
        quoted, unquoted, delimiter = match.groups()
        if record or quoted is not None or unquoted or delimiter == ",":
            record.append((quoted or "").replace('""', '"') + unquoted)
        if record and delimiter != ",":
            records.append(record)
            record = []
    return records


def clean_record(record: list[str], positions: Sequence[int] = CSV_POSITIONS) -> str:
    """Format the selected fields as a space-delimited line, replacing embedded spaces with `~`."""
    return "".join(record[position].replace(" ", "~") + " " for position in positions)


class ArchiveMember(NamedTuple):
    """A CSV archive member that sorts in delivery order. `lines` is None if it is unreadable."""

    modified_at: datetime.datetime
    file_path: str
    name: str
    size: int
    lines: list[str] | None


def read_archive_members(archives: Iterable[dict]) -> list[ArchiveMember]:
    """Return the CSV members of all readable ZIP archives."""
    members = []
    for row in archives:
        content = io.BytesIO(row["file_bytes"])
        if row["file_path"].endswith(".zip") and zipfile.is_zipfile(content):
            archive = zipfile.ZipFile(content)
            delivery_key = row["modified_at"], row["file_path"]
            members += [
                ArchiveMember(
                    *delivery_key,
                    m.filename,
                    m.file_size,
                    _read_member_lines(archive, m)
                )
                for m in archive.infolist()
                if m.filename.endswith(".csv")
            ]
    return members


def _read_member_lines(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> list[str] | None:
    try:
        _, *records = parse_csv_records(archive.read(member).decode(errors="replace"))
        return [clean_record(record) for record in records]
    except (zipfile.BadZipFile, zlib.error, IndexError, ValueError):
        return None


def rank_carriers_by_route(lines: Iterable[str]) -> list[tuple]:
    """Return the ten carriers with the lowest mean arrival delay on each route."""
    delays = defaultdict(lambda: defaultdict(list))
    for line in lines:
        carrier, origin, dest, _, _, delay = line.upper().split(" ")[4:10]
        if (
            carrier
            and origin
            and dest
            and re.fullmatch(r"[+-]?\d+(\.\d*)?(E\d+)?", delay)
        ):
            delays[origin, dest][carrier].append(float(delay))

    def sort_by_mean_delay(
        carrier_delays: dict[str, list[float]],
    ) -> list[tuple[float, str]]:
        return sorted(
            (fmean(values), carrier) for carrier, values in carrier_delays.items()
        )

    return [
        (*route, rank, carrier, mean)
        for route, carrier_delays in delays.items()
        for rank, (mean, carrier) in enumerate(sort_by_mean_delay(carrier_delays), 1)
        if rank <= 10
    ]


def pagerank(
    edges: Sequence[tuple[str, str, int]], damping: float = 0.85
) -> list[tuple]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition[nodes.index(src), nodes.index(dst)] = weight
    transition[transition.sum(axis=1) == 0] = 1
    transition = damping * transition / transition.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return list(zip(nodes, np.linalg.matrix_power(transition, 4096)[0].tolist()))


def shortest_path_costs(
    edges: Sequence[tuple[str, str, float]],
) -> dict[tuple[str, str], float]:
    """Compute shortest path costs for all connected pairs of distinct nodes (Floyd-Warshall)."""
    nodes = {node for edge in edges for node in edge[:2]}
    cost = defaultdict(lambda: math.inf, {(src, dst): c for src, dst, c in edges})
    for via in nodes:
        for src in nodes:
            for dst in nodes:
                cost[src, dst] = min(cost[src, dst], cost[src, via] + cost[via, dst])
    return {
        (src, dst): c for (src, dst), c in cost.items() if src != dst and c < math.inf
    }


def components(edges: Iterable[tuple[str, str]]) -> list[tuple]:
    """Return each node with the minimum node id and size of its connected component."""
    component_by_node: dict[str, set[str]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def fit_ridge_effects(
    flights: Sequence[tuple[str, str, float]], penalty: float
) -> list[tuple]:
    """Fit adjusted carrier and origin delays by ridge regression on a per-flight design matrix."""
    levels = sorted(
        {("carrier", f[0]) for f in flights} | {("origin", f[1]) for f in flights}
    )
    design = np.array(
        [
            [level in (("carrier", c), ("origin", o)) for level in levels]
            for c, o, _ in flights
        ],
        dtype=float,
    )
    delays = np.array([delay for _, _, delay in flights])
    normal_matrix = design.T @ design + penalty * np.eye(len(levels))
    adjusted = delays.mean() + np.linalg.solve(
        normal_matrix, design.T @ (delays - delays.mean())
    )
    return [
        (*level, int(n), float(a))
        for level, n, a in zip(levels, design.sum(axis=0), adjusted)
    ]


def is_approx_quantile(
    estimate: float, values: Sequence[float], quantile: float, tolerance: float
) -> bool:
    """Return True if the estimate is in range and its rank is within `tolerance` of `quantile`."""
    min_rank = sum(value < estimate for value in values) / len(values)
    max_rank = sum(value <= estimate for value in values) / len(values)
    in_range = min(values) <= estimate <= max(values)
    return (
        in_range
        and min_rank <= quantile + tolerance
        and max_rank >= quantile - tolerance
    )
