"""Synthetic test inputs. All names, addresses and corrupt files here are fictitious."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from hoodreach.functions.shapes import SHAPE_TYPE
from hoodreach.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    SHAPE_TYPE: pa.list_(
        pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
    ),
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

HEADER = ["Name", "Type", "Address"]
LOOKUP = [
    ["Type", "category"],
    ["Clinic", "MH services"],
    ["Circle", "Support Group"],
    ["Circle", "Counselling"],
]


def square(x, y, side=1.0):
    return [
        (float(a), float(b))
        for a, b in [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]
    ]


def ring(*coordinates):
    return list(zip(map(float, coordinates[::2]), map(float, coordinates[1::2])))


def add_file(folder, table_name, rows) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        column: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
        for i, (column, data_type) in enumerate(SCHEMAS[table_name].items())
    }
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(folder, tables) -> str:
    """Write all input tables; any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def world_to_tables(world) -> dict:
    return {name: list(getattr(world, name)) for name in SCHEMAS}


def sheet_xml(rows) -> str:
    """Serialize rows of strings, numbers and None to worksheet XML."""

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_num}">{"".join(render_cell(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, 1)
    )


def xlsx(*sheets, shared="") -> bytes:
    """Build a workbook from sheets given as rows or XML. Sheet files are numbered in reverse tab order."""

    def render_relationships(*relationships):
        entries = "".join(
            f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'

    files = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    tabs = "".join(
        f'<sheet name="Tab {i}" sheetId="{9 - i}" r:id="rId{i}"/>'
        for i in range(len(sheets))
    )
    parts = {
        "_rels/.rels": render_relationships(
            ("rId1", "officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *((f"rId{i}", "worksheet", file) for i, file in enumerate(files))
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{tabs}</sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>',
    }
    for file, sheet in zip(files, sheets):
        rows_xml = sheet if isinstance(sheet, str) else sheet_xml(sheet)
        parts[f"xl/{file}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def _edge_case_workbooks(world):
    a, b, c, d = [row.address for row in world.official.values()][:400:100]
    existing_facility = next(
        row for row in world.facilities if row.facility_name and row.address
    )
    first = xlsx(
        [HEADER, ["Elm", "Clinic", a], ["Oak", "Circle", b], ["Ash", None, None]],
        LOOKUP,
    )
    second = xlsx(
        [
            [],
            ["Address", "Type", "Name", "Type"],
            [a, "Clinic", "Elm", "x"],
            [c, "Circle", "Elm"],
        ],
        LOOKUP,
    )
    latest_rows = [
        [*HEADER, "Places"],
        ["Oak", "Circle", b, 12],
        ["Oak", "Circle", b, "12"],
        [None, "Clinic", d.lower()],
        ["", "", ""],
        [42, "Unlisted", "--"],
        [
            existing_facility.facility_name.upper(),
            None,
            f" {existing_facility.address}!",
        ],
    ]
    submissions = [
        ("Maple", 1, first),
        (
            "Maple",
            9,
            xlsx(latest_rows, [*LOOKUP, LOOKUP[1], ["Unlisted", None, "ask"]]),
        ),
        ("Maple", 2, first),
        ("Maple", 2, second),
        ("Maple", 10, first[:200]),
        ("Birch", 1, first),
        ("Birch", 2, xlsx([HEADER], [])),
        ("Cedar", 1, None),
        ("Cedar", 2, xlsx([HEADER, ["Fir", "Clinic", a]])),
        ("Cedar", 3, xlsx([["Name", "type", "Address"], ["Fir", "Clinic", a]], LOOKUP)),
        ("Cedar", 4, xlsx([], LOOKUP)),
        ("Larch", 1, xlsx([["Type", "Address"], ["Clinic", c]], LOOKUP)),
    ]
    return [
        (100 + i, agency, "list.xlsx", datetime(2024, 5, day), data)
        for i, (agency, day, data) in enumerate(submissions)
    ]


def _edge_case_blocks(world):
    lon, lat = world.census_blocks[40].shape[0][0][0]

    def to_lon_lat(*polygons):
        return [
            [[(lon + x / 1024, lat + y / 1024) for x, y in r] for r in polygon]
            for polygon in polygons
        ]

    shell = ring(0, 0, 4, 0.25, 4.25, 4, 0.25, 3.75)
    shapes = [
        [],
        [[]],
        [[[]]],
        to_lon_lat([ring(0, 0)]),
        to_lon_lat([ring(0, 0, 1, 1, 0, 0, 1, 1)]),
        to_lon_lat([ring(0, 0, 1, 1), shell]),
        to_lon_lat([shell, shell[::-1]]),
        to_lon_lat([ring(0, 0, 3, 2, 3.25, 0, 0.25, 1)]),
        to_lon_lat([shell, ring(1, 1, 1, 1), square(1, 1, 2)], [square(1.5, 1.5)]),
        to_lon_lat([shell], [ring(2, 2, 6, 2.5, 5, 6)]),
    ]
    dauid = world.area_links[0].dauid
    return [(f"{dauid}9{i:02d}", shape) for i, shape in enumerate(shapes)] + [
        ("7", to_lon_lat([shell]))
    ]


def tables_with_edge_cases(world) -> dict:
    """Return the tables with extra nulls, duplicates, hot keys and degenerate rows, within the data contract."""
    rng = random.Random(7)
    tables = world_to_tables(world)

    def update_random_rows(name, fraction, **values):
        tables[name] = [
            row._replace(**values) if rng.random() < fraction else row
            for row in tables[name]
        ]

    hub = next(
        row for row in world.facilities if row.mh_id in world.snapped(world.pins)
    )
    update_random_rows("facilities", 0.3, lat=hub.lat, lon=hub.lon)
    update_random_rows("router_results", 0.3, mh_id=hub.mh_id, time_s=901)
    update_random_rows("router_results", 0.3, dbuid=world.block_pop[0].dbuid)
    update_random_rows("router_results", 0.75, time_s=1500)
    update_random_rows("router_results", 0.005, time_s=900)
    update_random_rows("walk_edges", 0.1, length_m=0)
    update_random_rows("walk_edges", 0.3, length_m=200)
    update_random_rows("walk_edges", 0.02, time_s=-1)
    nullable_columns = {
        "hood_pop": ["hood_name", "total_pop"],
        "census_blocks": ["shape"],
        "block_pop": ["pop"],
        "area_links": ["hood_id"],
        "facilities": [
            "facility_name",
            "facility_type",
            "address",
            "blurb",
            "lat",
            "lon",
        ],
        "facility_types": ["facility_type", "category"],
        "gazetteer": ["address", "lat", "lon"],
        "walk_edges": ["length_m", "time_s", "walkable"],
        "router_results": ["dbuid", "mh_id", "distance_m", "time_s"],
    }
    for name, columns in nullable_columns.items():
        for column in columns:
            update_random_rows(name, 0.05, **{column: None})
    for name in ("facility_types", "walk_edges", "router_results"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 5)

    vertices = [vertex for hood in world.hoods for vertex in hood.shape[0][0][:2]]
    outliers = [(0.0, 0.0), (hub.lat, hub.lon), (13.5, 0.0)]
    names = [
        "Élan Centre",
        "elan centre",
        "ÉLAN  CENTER!",
        "--",
        "心理中心 🌿",
        "心理中心",
    ]
    extra_rows = [
        hub._replace(lon=lon, lat=lat, facility_type="Grief group")
        for lon, lat in vertices + outliers
    ]
    extra_rows += [
        hub._replace(facility_name=name, address=name, lat=hub.lat + i / 1000)
        for i, name in enumerate(names)
    ]
    tables["facilities"] += [
        row._replace(mh_id=1000 + i) for i, row in enumerate(extra_rows)
    ]
    tables["walk_nodes"] += [
        node._replace(node_id=-i) for i, node in enumerate(world.walk_nodes[:8])
    ]
    tables["gazetteer"] += [(1, "--", hub.lat, hub.lon), (2, None, hub.lat, hub.lon)]
    tables["census_blocks"] += _edge_case_blocks(world)
    tables["block_pop"] += [(dbuid, 17) for dbuid, _ in _edge_case_blocks(world)]
    tables["workbooks"] += _edge_case_workbooks(world)
    router_result = world.router_results[0]
    for offset in (-1, 0):
        around_midnight = datetime(2024, 3, 14) + timedelta(microseconds=offset)
        tables["router_results"].append(
            router_result._replace(routed_at=around_midnight)
        )
    return tables
