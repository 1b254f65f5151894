"""Input tables as plain Python objects, with brute-force expected results shared across tests."""

import io
import re
import zipfile
from collections import defaultdict, namedtuple
from fractions import Fraction
from functools import cache, cached_property
from xml.dom import minidom

import duckdb
import numpy as np
import pyarrow.parquet as pq

from hoodreach.sources.tables import SCHEMAS
from tests.support import geometry, graphs
from tests.support.compare import collect_rows

CITY = "VELDMOOR"
CATEGORIES = {
    "Counselling": ("mh_counselling_", (3, 5)),
    "MH services": ("mh_services_", (1, 3, 5)),
    "Support Group": ("mh_supportgroup_", (5, 10)),
}
MASKED_HOODS = {
    "3001",
    "3006",
    "3019",
    "3030",
    "3042",
    "3050",
    "3051",
    "3057",
    "3064",
    "3084",
}

Listed = namedtuple(
    "Listed",
    "workbook_id source_row facility_name facility_type address description places",
)
Prepared = namedtuple(
    "Prepared",
    "mh_id workbook_id source_row facility_name facility_type address category lat lon matched",
)


def text_key(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").upper()))


def ratio(numerator, denominator):
    return Fraction(numerator) / denominator if denominator else None


def _parse_sheets(data):
    """Parse each sheet into a list of (row number, {column letters: text or number}). Return None if unreadable."""

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell):
        value = get_text(cell, "v")
        cell_type = cell.getAttribute("t")
        return (
            shared_strings[int(value)]
            if cell_type == "s"
            else float(value) if value else get_text(cell, "t")
        )

    def parse_row(row):
        cells = {
            cell.getAttribute("r").rstrip("0123456789"): parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        return {column: value for column, value in cells.items() if value != ""}

    if not zipfile.is_zipfile(io.BytesIO(data or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(data))
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    parts = [
        f"xl/{targets[sheet.getAttribute('r:id')]}"
        for sheet in find_elements("xl/workbook.xml", "sheet")
    ]
    return [
        [
            (int(row.getAttribute("r")), parse_row(row))
            for row in find_elements(part, "row")
            if parse_row(row)
        ]
        for part in parts
    ]


class World:
    """In-memory test dataset. Each table is exposed as a list of named tuples, e.g. ``world.hoods``."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            self._database.register(name, table)
            row_type = namedtuple(name, table.column_names)
            setattr(
                self,
                name,
                [row_type(*values) for values in collect_rows(table.to_pylist())],
            )

    def sql(self, statement):
        return self._database.sql(statement)

    # Geography

    @cached_property
    def hood_shapes(self):
        return {hood.hood_id: geometry.project_shape(hood.shape) for hood in self.hoods}

    @cached_property
    def areas(self):
        """Neighbourhood IDs for each reporting area."""
        city_hood_ids = [hood.hood_id for hood in self.hoods if hood.city == CITY]
        return {"0": city_hood_ids} | {hood_id: [hood_id] for hood_id in city_hood_ids}

    @cached_property
    def centroids(self):
        by_block = {
            block.dbuid: geometry.centroid(geometry.project_shape(block.shape))
            for block in self.census_blocks
        }
        return {dbuid: point for dbuid, point in by_block.items() if point}

    @staticmethod
    def positions(rows):
        """Return the projected position of each row that has coordinates, keyed by its first column."""
        geocoded = [row for row in rows if row.lat is not None and row.lon is not None]
        projected = geometry.project([(row.lon, row.lat) for row in geocoded]).tolist()
        return {row[0]: point for row, point in zip(geocoded, projected)}

    @cached_property
    def pins(self):
        return self.positions(self.facilities)

    def near_hoods(self, points, radius_m):
        """Map each neighbourhood to {point key: distance} for the points within the radius."""
        keys = list(points)
        coords = np.reshape(list(points.values()), (-1, 2))
        nearby = {}
        for hood_id, shape in self.hood_shapes.items():
            vertices = np.reshape([a for a, _ in geometry.shape_edges(shape)], (-1, 2))
            low = vertices.min(0, initial=np.inf) - radius_m - 1
            high = vertices.max(0, initial=-np.inf) + radius_m + 1
            in_bbox = np.flatnonzero(((coords >= low) & (coords <= high)).all(1))
            distances = geometry.distances(coords[in_bbox], shape).tolist()
            nearby[hood_id] = {
                keys[i]: distance
                for i, distance in zip(in_bbox, distances)
                if distance <= radius_m
            }
        return nearby

    @staticmethod
    def around(nearby, hood_ids, radius_m):
        return {
            key
            for hood_id in hood_ids
            for key, distance in nearby[hood_id].items()
            if distance <= radius_m
        }

    # Population

    @cached_property
    def pop(self):
        return {block.dbuid: block.pop or 0 for block in self.block_pop}

    @cached_property
    def linked(self):
        hood_by_dauid = dict(self.area_links)
        blocks_by_hood = defaultdict(list)
        for dbuid in self.pop:
            blocks_by_hood[hood_by_dauid.get(dbuid[:8])].append(dbuid)
        return blocks_by_hood

    def total_pop(self, hood_ids):
        selected_ids = set(hood_ids)
        totals = [
            row.total_pop
            for row in self.hood_pop
            if row.hood_id in selected_ids and row.total_pop is not None
        ]
        return sum(totals) if totals else None

    # Facilities and addresses

    def members(self, category):
        types = {
            row.facility_type for row in self.facility_types if row.category == category
        } - {None}
        return {
            facility.mh_id
            for facility in self.facilities
            if facility.facility_type in types
        }

    @cached_property
    def official(self):
        """Gazetteer rows with coordinates, deduplicated by address key, keeping the lowest ID."""
        geocoded = (
            row for row in self.gazetteer if row.lat is not None and row.lon is not None
        )
        return {
            text_key(row.address): row
            for row in sorted(geocoded, reverse=True)
            if text_key(row.address)
        }

    # Workbooks

    @cached_property
    def sheets(self):
        return {
            workbook.workbook_id: _parse_sheets(workbook.xlsx)
            for workbook in self.workbooks
        }

    def _header(self, workbook_id):
        first_sheet = (self.sheets[workbook_id] or [[]])[0]
        return (
            {text: column for column, text in reversed(first_sheet[0][1].items())}
            if first_sheet
            else {}
        )

    def fault(self, workbook_id):
        if not self.sheets[workbook_id]:
            return "unreadable"
        if len(self.sheets[workbook_id]) < 2:
            return "no_lookup_sheet"
        return (
            None
            if {"Type", "Address"} <= set(self._header(workbook_id))
            else "missing_column"
        )

    def listed(self, workbook_id):
        header, rows = self._header(workbook_id), []
        for row_num, cells in (self.sheets[workbook_id] or [[]])[0][1:]:
            texts = [
                cells.get(header.get(name))
                for name in ("Name", "Type", "Address", "Description")
            ]
            places = cells.get(header.get("Places"))
            texts = [f"{text:g}" if isinstance(text, float) else text for text in texts]
            rows.append(
                Listed(
                    workbook_id,
                    row_num,
                    *texts,
                    places if isinstance(places, float) else None,
                )
            )
        return rows

    def lookup(self, workbook_id):
        sheets = self.sheets[workbook_id] or []
        rows = sheets[1][1:] if len(sheets) > 1 else []
        return [
            (row_num, cells["A"], cells["B"])
            for row_num, cells in rows
            if "A" in cells and "B" in cells
        ]

    @cached_property
    def valid_by_agency(self):
        workbooks_by_agency = defaultdict(list)
        for workbook in sorted(
            self.workbooks, key=lambda w: (w.sent_at, w.workbook_id)
        ):
            if not self.fault(workbook.workbook_id):
                workbooks_by_agency[workbook.agency].append(workbook)
        return dict(workbooks_by_agency)

    @cache
    def prepared(self, workbook_index=-1):
        """Build the facility table from each agency's latest valid workbook, or earliest if ``workbook_index`` is 0."""
        rows = []
        for workbook_id in sorted(
            workbooks[workbook_index].workbook_id
            for workbooks in self.valid_by_agency.values()
        ):
            lookup = self.lookup(workbook_id)
            for row in self.listed(workbook_id):
                address_match = self.official.get(text_key(row.address))
                position = (
                    (address_match.lat, address_match.lon, True)
                    if address_match
                    else (None, None, False)
                )
                for category in [
                    category
                    for _, facility_type, category in lookup
                    if facility_type == row.facility_type
                ] or [None]:
                    rows.append(Prepared(len(rows) + 1, *row[:5], category, *position))
        return rows

    # Routing

    @staticmethod
    def nearest(points, sites, k=1, radius_m=np.inf):
        """Return each point's k nearest sites within the radius as (key, distance) pairs."""
        keys = sorted(sites)
        coords = np.reshape([sites[key] for key in keys], (-1, 2))
        neighbours = {}
        for key, point in points.items():
            distances = np.hypot(*(coords - point).T)
            in_radius = np.flatnonzero(distances <= radius_m)
            neighbours[key] = [
                (keys[i], float(distances[i]))
                for i in in_radius[np.argsort(distances[in_radius], kind="stable")[:k]]
            ]
        return neighbours

    def snapped(self, points):
        nodes = {node.node_id: (node.x, node.y) for node in self.walk_nodes}
        return {
            key: matches[0][0]
            for key, matches in self.nearest(points, nodes, radius_m=500).items()
            if matches
        }

    @cached_property
    def block_nodes(self):
        return self.snapped(self.centroids)

    @cached_property
    def blocks_at(self):
        blocks_by_node = defaultdict(list)
        for dbuid, node in self.block_nodes.items():
            blocks_by_node[node].append(dbuid)
        return blocks_by_node

    @cached_property
    def usable_edges(self):
        return [
            edge[:4]
            for edge in self.walk_edges
            if edge.walkable and None not in edge and min(edge[2:4]) >= 0
        ]

    def walks_to(self, points):
        """Return (dbuid, key, metres, seconds) for the shortest walk from each block to each reachable point."""
        incoming_edges = graphs.index_incoming_edges(self.usable_edges)
        costs_to = cache(lambda node: graphs.costs_to(node, incoming_edges))
        return [
            (dbuid, key, *cost)
            for key, target in self.snapped(points).items()
            for node, cost in costs_to(target).items()
            for dbuid in self.blocks_at[node]
        ]

    @cached_property
    def walks(self):
        return self.walks_to(self.pins)

    # Indicators

    @staticmethod
    def least(walks):
        """Return the minimum distance from each block to each facility."""
        min_distances = defaultdict(dict)
        for dbuid, mh_id, metres, *_ in walks:
            if None not in (dbuid, mh_id, metres):
                min_distances[dbuid][mh_id] = min(
                    metres, min_distances[dbuid].get(mh_id, metres)
                )
        return min_distances

    @staticmethod
    def served(walks):
        return {
            dbuid
            for dbuid, mh_id, _, seconds, *_ in walks
            if None not in (mh_id, seconds) and seconds <= 900
        }

    @cached_property
    def unserved(self):
        served = self.served(self.router_results)
        return {
            dbuid: pop
            for dbuid, pop in self.pop.items()
            if pop > 0 and dbuid not in served
        }

    def indicators(self, areas, points, walks, k_values):
        """Compute each area's indicators as exact fractions, keyed by indicator name."""
        nearby = self.near_hoods(points, 100)
        served = self.served(walks)
        table = {}
        sorted_distances = {
            dbuid: sorted(metres.values())
            for dbuid, metres in self.least(walks).items()
        }
        for area, hood_ids in areas.items():
            pop_by_block = {
                dbuid: self.pop[dbuid]
                for hood_id in hood_ids
                for dbuid in self.linked[hood_id]
            }
            routed = [
                (pop, sorted_distances[dbuid])
                for dbuid, pop in pop_by_block.items()
                if dbuid in sorted_distances
            ]
            row = table[area] = {"num_region": len(self.around(nearby, hood_ids, 0))}
            n_nearby = len(self.around(nearby, hood_ids, 100))
            row["num_per_1000_res_plus_buffer"] = ratio(
                1000 * n_nearby, self.total_pop(hood_ids)
            )
            for k in k_values:
                weighted_sum = sum(
                    pop * ratio(sum(metres[:k]), len(metres[:k]))
                    for pop, metres in routed
                )
                row[f"dist_closest_{k}_popwt"] = ratio(
                    weighted_sum, 1000 * sum(pop for pop, _ in routed)
                )
            served_pop = sum(
                pop for dbuid, pop in pop_by_block.items() if dbuid in served
            )
            row["pct_within_15_mins"] = ratio(
                100 * served_pop, sum(pop_by_block.values())
            )
        return table

    def variables(self, get_category_ids, points, walks, own_walks=False):
        """Return rounded, unmasked values by (variable, area). ``get_category_ids`` returns a category's facility IDs."""
        values = {}
        for category, (prefix, k_values) in CATEGORIES.items():
            ids = get_category_ids(category)
            category_points = {
                key: point for key, point in points.items() if key in ids
            }
            selected_walks = (
                [walk for walk in walks if walk[1] in ids] if own_walks else walks
            )
            for area, row in self.indicators(
                self.areas, category_points, selected_walks, k_values
            ).items():
                for name, value in row.items():
                    values[prefix + name, area] = (
                        None if value is None else float(round(value, 3))
                    )
        return values

    @cached_property
    def register_variables(self):
        return self.variables(self.members, self.pins, self.router_results)

    @staticmethod
    def report(values):
        """Return the published report rows for the given variables."""
        return [
            (
                variable,
                area,
                None if "per_1000" in variable and area in MASKED_HOODS else value,
            )
            for (variable, area), value in values.items()
            if "pct" not in variable
        ]
