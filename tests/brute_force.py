"""Brute-force, single-machine reference implementations for logic that SQL cannot express."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import numpy as np

Edge = tuple[str, str]


def real_date(row: dict) -> date | None:
    try:
        return date(row["year"], row["month"], row["dayofmonth"])
    except (TypeError, ValueError):
        return None


def extract_edges(rows: Iterable[dict]) -> list[Edge]:
    pairs = ((row["origin"], row["dest"]) for row in rows)
    return [pair for pair in pairs if None not in pair]


def adjacency_matrix(edges: list[Edge]) -> tuple[list[str], np.ndarray]:
    """Return the sorted airports and a matrix of flight counts by origin and destination."""
    airports = sorted({vertex for edge in edges for vertex in edge})
    airport_index = {airport: index for index, airport in enumerate(airports)}
    flights = np.zeros((len(airports), len(airports)))
    for src, dst in edges:
        flights[airport_index[src], airport_index[dst]] += 1
    return airports, flights


def exact_pagerank(edges: list[Edge], reset_prob: float = 0.15) -> dict[str, float]:
    airports, flights = adjacency_matrix(edges)
    transitions = flights / np.maximum(flights.sum(axis=1, keepdims=True), 1)
    system = np.eye(len(airports)) - (1 - reset_prob) * transitions.T
    ranks = np.linalg.solve(system, np.full(len(airports), reset_prob))
    return dict(zip(airports, ranks / ranks.mean()))


def shortest_paths(edges: list[Edge]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the airports, all-pairs hop distances and shortest-path counts."""
    airports, flights = adjacency_matrix(edges)
    routes = (flights > 0).astype(float)
    frontier = np.eye(len(airports))
    path_counts = frontier.copy()
    hops = np.where(frontier > 0, 0, np.inf)
    depth = 0
    while frontier.any():
        depth += 1
        frontier = np.where(path_counts > 0, 0, frontier @ routes)
        path_counts += frontier
        hops[frontier > 0] = depth
    return airports, hops, path_counts


def count_reachable(edges: list[Edge], max_hops: int) -> dict[str, int]:
    airports, hops, _ = shortest_paths(edges)
    return dict(zip(airports, (hops <= max_hops).sum(axis=1)))


def strong_components(edges: list[Edge]) -> dict[str, str]:
    airports, _, path_counts = shortest_paths(edges)
    same_component = (path_counts > 0) & (path_counts.T > 0)
    return {
        airport: airports[row.argmax()]
        for airport, row in zip(airports, same_component)
    }


def betweenness(edges: list[Edge]) -> dict[str, float]:
    airports, hops, path_counts = shortest_paths(edges)
    num_pairs = max((len(airports) - 1) * (len(airports) - 2), 1)
    scores = {}
    for v, airport in enumerate(airports):
        on_path = np.add.outer(hops[:, v], hops[v]) == hops
        ratio = (
            on_path
            * np.outer(path_counts[:, v], path_counts[v])
            / np.maximum(path_counts, 1)
        )
        ratio[v] = ratio[:, v] = 0
        scores[airport] = ratio.sum() / num_pairs
    return scores


def core_numbers(edges: list[Edge]) -> dict[str, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src] |= {dst} - {src}
        neighbours[dst] |= {src} - {dst}
    cores, core = {}, 0
    while neighbours:
        min_degree_vertex = min(
            neighbours, key=lambda airport: len(neighbours[airport])
        )
        cores[min_degree_vertex] = core = max(core, len(neighbours[min_degree_vertex]))
        for neighbour in neighbours.pop(min_degree_vertex):
            neighbours[neighbour].remove(min_degree_vertex)
    return cores


def triangle_count(rows: Iterable[dict]) -> int:
    days = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if None not in (row["origin"], row["dest"], real_date(row)):
            days[row["origin"]][row["dest"]].append(real_date(row).toordinal())
    days = {
        src: {dst: np.sort(dates) for dst, dates in adj.items()}
        for src, adj in days.items()
    }
    total = 0
    for a in days:
        for b in days[a].keys() - {a}:
            for c in days.get(b, {}).keys() - {b}:
                if a in days.get(c, {}):
                    before = np.searchsorted(days[a][b], days[b][c], "left")
                    after = len(days[c][a]) - np.searchsorted(
                        days[c][a], days[b][c], "right"
                    )
                    total += int(before @ after)
    return total


def build_timetable(rows: Iterable[dict]) -> dict[tuple[date, str], set[tuple]]:
    """Group valid flights by date and origin as ``(dest, departs, arrives, minutes, flight)``."""
    legs = defaultdict(set)
    for row in rows:
        times = (row["crsdeptime"], row["crsarrtime"])
        if None in (
            *times,
            row["origin"],
            row["dest"],
            row["crselapsedtime"],
            real_date(row),
        ):
            continue
        valid_times = all(0 <= hhmm <= 2400 and hhmm % 100 < 60 for hhmm in times)
        if valid_times and row["origin"] != row["dest"] and row["crselapsedtime"] > 0:
            midnight = datetime.fromordinal(real_date(row).toordinal())
            departs, arrives = (
                midnight + timedelta(hours=hhmm // 100, minutes=hhmm % 100)
                for hhmm in times
            )
            if departs - arrives > timedelta(hours=3):
                arrives += timedelta(days=1)
            parts = (row["uniquecarrier"], row["flightnum"])
            flight_code = " ".join(str(part) for part in parts if part is not None)
            leg = (row["dest"], departs, arrives, row["crselapsedtime"], flight_code)
            legs[real_date(row), row["origin"]].add(leg)
    return legs


def quickest_journeys(
    legs: dict, origin: str, layover: int = 45
) -> dict[tuple[date, str], tuple]:
    """Find the minimum ``(minutes, arrival)`` per date and destination by exhaustive search."""
    best_minutes = {}
    stack = [
        (day, dest, arrives, minutes)
        for (day, src), departures in legs.items()
        if src == origin
        for dest, _, arrives, minutes, _ in departures
    ]
    while stack:
        day, airport, arrival, elapsed = stack.pop()
        if (
            airport == origin
            or best_minutes.get((day, airport, arrival), np.inf) <= elapsed
        ):
            continue
        best_minutes[day, airport, arrival] = elapsed
        for dest, departs, arrives, minutes, _ in legs.get((day, airport), ()):
            wait = (departs - arrival) // timedelta(minutes=1)
            if wait >= layover:
                stack.append((day, dest, arrives, elapsed + wait + minutes))
    candidates = defaultdict(list)
    for (day, airport, arrival), minutes in best_minutes.items():
        candidates[day, airport].append((minutes, arrival))
    return {key: min(journeys) for key, journeys in candidates.items()}


def normalize_tokens(line: str) -> list[str]:
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return ["".join(filter(str.isalpha, token.lower())) for token in tokens]


def word_counts(lines: Iterable[str]) -> Counter:
    return Counter(word for line in lines for word in normalize_tokens(line) if word)
