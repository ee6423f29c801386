"""Parse and validate responses from a 9x9 digit-puzzle service.

A response table has the columns ``payload_id, status_code, payload``. A response is readable if its
status is 200 and its payload is a JSON object whose ``puzzle`` and ``solution`` are 81-digit strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions import boards
from winnowry.functions.numbers import div, index_range
from winnowry.operators import quality
from winnowry.operators.partitioning import repartition_by_keys
from winnowry.workspace import materialize

BOARDS = ("puzzle", "solution")

HTTP_OK = 200

# Variants preserve the JSON type; with a string schema, an 81-digit number would parse as a board.
_REPLY_SCHEMA = "array<struct<puzzle: variant, solution: variant, seal: variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_NUMBER_LENGTH = 1000


def parse_replies(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse ``puzzle`` and ``solution``; both are null if unreadable."""
    # Spark's parser ignores trailing content after a JSON value. To detect malformed payloads, wrap
    # each in an array with its checksum as a sentinel and verify that the sentinel parses intact.
    checksum = F.md5("payload")
    # The parser rejects very long numbers. Truncated ones stay valid JSON and too long for a board.
    truncated = F.when(
        F.octet_length("payload") <= _MAX_NUMBER_LENGTH, F.col("payload")
    ).otherwise(F.regexp_replace("payload", r"(?<!\d)(\d{100})\d+", "$1"))
    wrapped = F.concat(
        F.lit("["), truncated, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = responses.withColumn(
        "_items", F.from_json(wrapped, _REPLY_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    def get_field(index: int, name: str) -> Column:
        return F.get("_items", index)[name].cast("string")

    readable = (
        (F.col("status_code") == HTTP_OK)
        & (get_field(1, "seal") == checksum)
        & boards.is_board(get_field(0, "puzzle"))
        & boards.is_board(get_field(0, "solution"))
    )
    decoded = parsed.withColumns(
        {name: F.when(readable, get_field(0, name)) for name in BOARDS}
    )
    return decoded.drop("_items").dropDuplicates(["payload_id"])


def is_readable() -> Column:
    """Return whether a response's boards were parsed successfully."""
    return F.col("puzzle").isNotNull()


def outcome(check_clues: bool = True) -> Column:
    """Return the first validation error of a parsed response, or ``ok``.

    A solution is valid if no group contains a duplicate digit, including blanks. If ``check_clues``
    is false, the puzzle only has to be readable.
    """
    puzzle = F.col("puzzle")
    solution = F.col("solution")
    return (
        F.when(~F.col("status_code").eqNullSafe(HTTP_OK), "http_error")
        .when(~is_readable(), "unreadable")
        .when(F.lit(check_clues) & boards.has_duplicate_digit(puzzle), "clue_conflict")
        .when(
            boards.has_duplicate_digit(solution, count_blanks=True), "invalid_solution"
        )
        .when(
            F.lit(check_clues) & ~boards.preserves_clues(puzzle, solution), "mismatch"
        )
        .otherwise("ok")
    )


def explode_board_cells(df: DataFrame, **board_cols: str) -> DataFrame:
    """Explode each row into 81 cell rows with coordinates ``r, c``.

    ``board_cols`` maps each output digit column to its source board column.
    """
    position = F.col("_position")
    return df.withColumn(
        "_position", F.explode(index_range(F.lit(boards.CELLS)))
    ).select(
        *df.drop(*board_cols.values()).columns,
        div(position, boards.SIDE).cast("int").alias("r"),
        (position % boards.SIDE).alias("c"),
        *(
            boards.digit_at(F.col(board), position).alias(name)
            for name, board in board_cols.items()
        ),
    )


def _repartition_readable_boards(parsed: DataFrame) -> DataFrame:
    """Repartition boards by ``payload_id`` before exploding, so checks avoid a cell-level shuffle."""
    return repartition_by_keys(
        parsed.filter(is_readable()).select("payload_id", *BOARDS), "payload_id"
    )


def decode_cells(parsed: DataFrame) -> DataFrame:
    """Return the cells of readable responses: ``payload_id, r, c, puzzle_digit, solution_digit``."""
    return explode_board_cells(
        _repartition_readable_boards(parsed),
        puzzle_digit="puzzle",
        solution_digit="solution",
    )


def check_solution_uniqueness(parsed: DataFrame) -> DataFrame:
    """Check, per rule, that every group in each readable solution has nine distinct digits.

    Only solutions that fail the check on the packed board are exploded to locate the violations.
    """
    rules = boards.board_groups()
    is_valid = ~boards.has_duplicate_digit(F.col("solution"), count_blanks=True)
    solutions = materialize(
        parsed.filter(is_readable()).select(
            "payload_id", "solution", is_valid.alias("valid")
        )
    )
    cells = explode_board_cells(
        repartition_by_keys(solutions.filter(~F.col("valid")), "payload_id"),
        digit="solution",
    )
    invalid_results = quality.check_group_uniqueness(
        cells, ["payload_id"], rules, "digit", boards.SIDE
    )
    valid_results = solutions.filter("valid").withColumns(
        {"rule_name": F.explode(F.lit(list(rules))), "n_bad_groups": F.lit(0)}
    )
    results = invalid_results.unionByName(
        valid_results.drop("solution"), allowMissingColumns=True
    )
    return results.withColumnRenamed("valid", "board_valid")


def find_conflicting_cells(parsed: DataFrame) -> DataFrame:
    """Return filled cells of either ``board`` whose ``digit`` repeats in a row, column or block."""
    board_entries = F.explode(F.map_from_arrays(F.lit(list(BOARDS)), F.array(*BOARDS)))
    packed = _repartition_readable_boards(parsed).select(
        "payload_id", board_entries.alias("board", "packed")
    )
    cells = explode_board_cells(
        packed.filter(boards.has_duplicate_digit(F.col("packed"))), digit="packed"
    )
    return quality.find_cell_conflicts(
        cells, ["payload_id", "board"], boards.board_groups(), "digit", 0
    )


def reconcile_clues(parsed: DataFrame) -> DataFrame:
    """Count cells by match category per readable response and flag if all clues are preserved."""
    clue = F.col("puzzle_digit")
    answer = F.col("solution_digit")
    conditions = {
        "n_equal": (clue > 0) & (clue == answer),
        "n_different": (clue > 0) & (answer > 0) & (clue != answer),
        "n_puzzle_only": (clue > 0) & (answer == 0),
        "n_solution_only": (clue == 0) & (answer > 0),
        "n_both_blank": (clue == 0) & (answer == 0),
    }
    return (
        decode_cells(parsed)
        .groupBy("payload_id")
        .agg(
            *(
                F.count_if(cond).cast("int").alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("consistent", F.col("n_different") + F.col("n_puzzle_only") == 0)
    )
