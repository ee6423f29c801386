"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from winnowry.sources.tables import SCHEMAS, table_path

SOLVED = "".join(
    str((3 * (r % 3) + r // 3 + c) % 9 + 1) for r in range(9) for c in range(9)
)


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named standard table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write standard tables as Parquet and return the output directory path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), table_path(str(output_dir), name))
    return str(output_dir)


def _timestamp_at(hours: float) -> datetime:
    return datetime(2024, 2, 28, tzinfo=UTC) + timedelta(hours=hours)


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows[::-1] + rows[::3]


def books() -> list[tuple]:
    prose = "\ufeffУниверситет\r\nи школа\rт. е. Мир… «Война!» — сказал А. Б. Ви."
    long_book = " ".join(
        f"Глава {'абвгд'[n % 5] * (n % 7 + 1)} и школа." for n in range(3000)
    )
    return [
        (
            5,
            "a.txt",
            _timestamp_at(23.99),
            "Война и мир. Мир, мир! И? Кто-то ждёт café 12.",
        ),
        (-3, "b.txt", _timestamp_at(24), prose),
        (
            2**62,
            "a.txt",
            _timestamp_at(23.99),
            "Мир и война. \u212aelvin İzmir 3.14 Ёж.\xa0 \u2003. См. Рис",
        ),
        (
            7,
            "c.txt",
            _timestamp_at(1),
            "Война и мир. Мир, мир! И? Кто-то ждёт café 12.",
        ),
        (8, "c.txt", _timestamp_at(100), None),
        (9, "d.txt", _timestamp_at(-30), ""),
        (10, "e.txt", _timestamp_at(50), "12 ... ?! 🙂"),
        (11, "f.txt", _timestamp_at(50), "мир война " * 5000),
        (12, "g.txt", _timestamp_at(49), long_book),
        (13, "g.txt", _timestamp_at(2), 'Он сказал: "Да.") (Нет?)  Ок'),
    ]


def search_requests() -> list[tuple]:
    searches = [
        ["война", "мир"],
        ["мир", "война", "мир"],
        ["школа"],
        ["школа", "глава", "бб"],
        ["Мир"],
        [" мир"],
        ["и"],
        ["мир", None],
        ["мир", "нет-такого"],
        [""],
        [],
        None,
    ]
    return _with_duplicates(
        [(n - 2, _timestamp_at(6 * n), terms) for n, terms in enumerate(searches)]
    )


def survey_choices() -> list[tuple]:
    durations = [
        "120",
        "200",
        " 300 ",
        "+400",
        "500",
        "9000",
        "-5",
        "0121",
        "1.5",
        "\t300",
    ]
    durations += [
        "300\n",
        None,
        "",
        "NA",
        "٣٠٠",
        "1" * 19,
        "41000000000000",
        "250",
        "250",
        "350",
    ]
    genders = [
        "Male",
        " male\t",
        "\u3000FEMALE",
        None,
        "None",
        "none",
        "\xa0",
        "r2d2",
        "x²",
    ]
    regions = ["North", "north ", None, "NA", "North", None]
    rows = [
        (1, 0, "Seconds", 'Gender, "as told"?', "Coded", None, "NA", "Job\r\ntitle")
    ]
    rows += [
        (
            1,
            n,
            duration,
            genders[n % 9],
            "-1",
            "18-21",
            regions[n % 6],
            " NA",
            "Pen",
            None,
            "",
            "-1",
        )
        for n, duration in enumerate(durations, 1)
    ]
    rows += [(2, 0, "Seconds"), (3, 4, "500", "Male"), (5, 1, "soon")]
    return rows + [(-4, n, "300", "Other", None, None, "South") for n in range(4)]


def survey_freeform() -> list[tuple]:
    return [
        (1, 0, "Free text", "n/a", None, "Anything else?"),
        (1, 2, "MALE", "a,b", 'say "hi"', "\\"),
        (1, 3, "line\r\nbreak", "lone\rreturn", "ends\n", '\\"'),
        (1, 4, "", "NaN", " padded ", '"'),
        (1, 5, None, None, None, None),
        (1, 8, "７", "#hash", "\ufeffmark", "🦄" + "long " * 3000),
        (1, 18, "\r", "\n", '""', "\x00"),
        (1, 99, "no such respondent"),
        (3, 0, "only here"),
        (77, 1, "no such survey"),
    ]


def series_points() -> list[tuple]:
    noise = np.random.default_rng(1).normal(size=40).round(3).tolist()
    series = {
        1: [(x, 2 * x + 1) for x in range(7)],
        2: [(1, 1), (1, 3), (1, 3)],
        3: [(4, 5)],
        4: [(None, 1), (1, nan), (inf, 2), (2, None), (3, -inf)],
        5: [(2e6 + n / 4, n + e + 90 * (n == 17)) for n, e in enumerate(noise)]
        + [(2e6, None)],
        6: [(x, 0.1) for x in range(6)] + [(nan, 0.1)],
        -7: [(0, y) for y in (1, 1, 1, 2, 2)] + [(5, 0), (5, 100)],
    }
    points = [
        (series_id, *point) for series_id, points in series.items() for point in points
    ]
    return _with_duplicates([(n - 20, *point) for n, point in enumerate(points)])


def array_to_cell_rows(array_id: int, values: np.ndarray | list) -> list[tuple]:
    """Flatten a 2D array into (array_id, row, column, value) tuples."""
    return [
        (array_id, i, j, value.item())
        for (i, j), value in np.ndenumerate(np.array(values))
    ]


def matrix_cells() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = array_to_cell_rows(1, [[3.0, 0, 0], [0, -0.0, 4]]) + array_to_cell_rows(
        2, np.eye(12)
    )
    rows += (
        array_to_cell_rows(3, np.zeros((2, 2)))
        + array_to_cell_rows(4, [[-2.5]])
        + array_to_cell_rows(5, [[1.0, -7, 3]])
    )
    rows += array_to_cell_rows(6, rng.normal(size=(700, 14)))[5:]
    rows += array_to_cell_rows(7, rng.normal(size=(13, 70)))[::2] + array_to_cell_rows(
        8, np.ones((11, 11))
    )
    rows += [
        (9, 0, 0, nan),
        (9, 1, 1, None),
        (9, 4, 4, inf),
        (9, 0, 2, 1e-12),
        (9, 4, 1, 2.0),
    ]
    rows += [(10, 2, 5, None), (-11, 0, 0, 1.0), (-11, 1, 0, -1.0)]
    return _with_duplicates(
        rows + array_to_cell_rows(12, 1e6 + rng.normal(size=(20, 3)))
    )


def embeddings() -> list[tuple]:
    vectors = (
        np.random.default_rng(3).normal(size=(90, 64)) * np.arange(1, 65) + 500
    ).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [nan] * 64,
        [None] + [1.0] * 63,
        [inf] * 64,
    ]
    return list(enumerate(vectors + vectors[:2] + invalid_vectors))


def grid_cells() -> list[tuple]:
    rows = array_to_cell_rows(1, np.random.default_rng(4).integers(0, 2, (6, 5)))[3:]
    rows += (
        array_to_cell_rows(2, [[1]])
        + array_to_cell_rows(3, [[1, 0, 1]])
        + array_to_cell_rows(4, [[1, 1], [0, 1]])
    )
    return _with_duplicates(
        rows + [(5, 0, 0, None), (5, 3 * 10**9, 2, 1), (5, 0, 1, 7)]
    )


def puzzle_payloads() -> list[tuple]:
    puzzle = "".join(digit if i % 7 < 3 else "0" for i, digit in enumerate(SOLVED))

    def make_payload(
        puzzle: object = puzzle, solution: object = SOLVED, **extra_fields: object
    ) -> str:
        return json.dumps({"puzzle": puzzle, "solution": solution, **extra_fields})

    payloads = [
        make_payload(),
        f"\n {make_payload(meta={'puzzle': 'none'}, seal=1)}\t",
        make_payload("0" * 81),
        make_payload("1" + "0" * 9 + "2" + "0" * 70),
        make_payload("1" + "0" * 9 + "1" + "0" * 70),
        make_payload("1" + "0" * 71 + "1" + "0" * 8),
        make_payload("0" * 8 + "11" + "0" * 71),
        make_payload("123456780" + "0" * 8 + "9" + "0" * 63),
        make_payload(solution="0" + SOLVED[1:]),
        make_payload(solution="2" + SOLVED[1:]),
        make_payload(solution="0" * 81),
        make_payload(solution=SOLVED[::-1]),
        make_payload(solution=int(SOLVED)),
        make_payload(solution=SOLVED + "\n"),
        make_payload(solution="５" + SOLVED[1:]),
        make_payload(solution=None),
        make_payload([puzzle]),
        '{"puzzle": "first", ' + make_payload()[1:],
        make_payload()[:-1] + ', "puzzle": 5}',
        make_payload()[:-1],
        make_payload() + " and more",
        make_payload() + "," + make_payload(),
        make_payload() + "]",
        make_payload().replace('"', "'"),
        f"[{make_payload()}]",
        "null",
        "",
        None,
    ]
    difficulties = ["easy", None, "unknown", "Hard"]
    rows = [
        (n, _timestamp_at(5 * n), difficulties[n % 4], 200, payload)
        for n, payload in enumerate(payloads)
    ]
    rows += [
        (-1, _timestamp_at(0), None, 203, make_payload()),
        (-2, _timestamp_at(0), None, None, make_payload()),
    ]
    return _with_duplicates(rows)


def audio_samples() -> list[tuple]:
    loudness = np.repeat(np.random.default_rng(5).choice([0, 0.02, 1, 1], 2500), 3)
    clips = {
        (1, 100): [0, 0, 0, 0.5, -0.5, 0.5, 1, -1, 1, 0.9],
        (2, 100): [0.5] * 6,
        (3, 8000): [0.25] * 100,
        (4, 133): [1],
        (5, 100): [
            0,
            0,
            0,
            1,
            None,
            1,
            1,
            1,
            1,
            nan,
            1,
            1,
            0.5,
            0.5,
            0.5,
            1,
            inf,
            None,
        ],
        (1 - 2**62, 100): (np.rint(loudness * 16384) / 32768).tolist(),
    }
    rows = [
        (*clip, idx, amp)
        for clip, amps in clips.items()
        for idx, amp in enumerate(amps)
    ]
    large_index_rows = [(7, 100, 3 * 10**10 + n, n / 8) for n in range(6)]
    return _with_duplicates(rows[:-500] + rows[-490:] + large_index_rows)


def images() -> list[tuple]:
    rng = np.random.default_rng(6)

    def make_image_row(
        image_id: int, bgr: np.ndarray, overlay_id: int | None = None
    ) -> tuple:
        return image_id, *bgr.shape[:2], overlay_id, bgr.astype(np.uint8).tobytes()

    glasses = np.full((8, 20, 3), 255)
    glasses[2:6, 2:9], glasses[2:6, 11:18], glasses[0] = (10, 20, 30), 250, 251
    return [
        make_image_row(1, rng.integers(0, 256, (160, 170, 3)), 2),
        make_image_row(2, glasses),
        make_image_row(3, np.zeros((4, 3, 3)), 99),
        make_image_row(-4, np.full((1, 1, 3), 200), 6),
        make_image_row(5, rng.integers(0, 256, (32, 32, 3)), 2),
        (6, 2, 2, 2, b"short"),
        (7, -1, -1, None, b"abc"),
        (8, None, 3, 2, b""),
        (9, 2, 2, 7, None),
        (10, 2**31 - 1, 2**31 - 1, None, b"abc"),
    ]


def boxes() -> list[tuple]:
    rows = []
    faces = [(1, 5, 5, 150, 150), (1, -40, -90, 160, 200)]
    faces += [(1, 5, 5, 149, 150), (1, 500, 0, 150, 150)]
    faces += [(image_id, 0, 0, 150, 150) for image_id in (3, -4, 6, 9, 404)]
    faces += [(5, -50, -70, 150, 150), (5, 3, 3, 0, 5), (5, 9, 9, -4, -4)]
    for n, (image_id, *box) in enumerate(faces):
        rows.append((10 * n, image_id, None, *box))
        rows.append((10 * n + 1, image_id, 10 * n, 90, 42, 20, 20))
        rows.append((10 * n + 2, image_id, 10 * n, 30, 40, 20 - 3 * n, 20))
    rows += [(3, 1, 0, 90, 0, 8, 8), (4, 1, 1, 0, 0, 2, 2)]
    rows += [(5, 3, 0, 0, 0, 2, 2), (6, 1, 777, 0, 0, 2, 2)]
    rows += [
        (200, 1, None, 0, 0, 150, 150),
        (201, 1, 200, 7, 7, 9, 9),
        (202, 1, 200, 7, 7, 9, 9),
    ]
    return rows + [(300, 1, None, 0, 0, 150, 150), (301, 1, 300, 7, 7, 9, 9)]


def build_table_rows() -> dict[str, list[tuple]]:
    """Return the edge-case rows for every standard table, keyed by table name."""
    builders = [
        books,
        search_requests,
        survey_choices,
        survey_freeform,
        series_points,
        boxes,
    ]
    builders += [
        matrix_cells,
        embeddings,
        grid_cells,
        puzzle_payloads,
        audio_samples,
        images,
    ]
    return {builder.__name__: builder() for builder in builders} | {
        "stop_words": list(
            enumerate(["и", "\xa0и\u2003", "", " ", "Мир", "кто то", "т\t"])
        ),
        "documents": [
            (4, "Re: on, and ON. The of. re on"),
            (-1, None),
            (2, "on! re? Moon re-on"),
        ],
    }
