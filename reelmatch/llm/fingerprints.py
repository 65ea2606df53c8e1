"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraphs, using only column expressions.

Each paragraph digest is added to one cell in each of three rows. Subtracting the sketches of two versions cancels
all the paragraphs they share. A pure cell, one left with a single digest, yields that digest, and removing it from
its other cells exposes more pure cells (Goodrich and Mitzenmacher, 2011). If this peeling stalls, both sketches are
rebuilt with more cells.

A sketch is stored as a sorted array of its non-empty cells, so every step takes O(n log n) for n paragraphs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS = 3
INITIAL_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
# At 16 * 4^23 cells per row, decoding only fails if two digests collide in 150 bits.
MAX_ATTEMPTS = 24
MAX_PEELS = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 hash of each distinct paragraph (a trimmed, non-blank line). Null text gives an empty array."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _cell(position: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        position.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _digest_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell updates, one per sketch row, that add a digest `count` times."""
    positions = [
        F.pmod(F.xxhash64(digest, F.lit(row)), width) * ROWS + row
        for row in range(ROWS)
    ]
    return F.array(
        *[_cell(position, count, digest, _checksum(digest)) for position in positions]
    )


def _add_entry(total: Column, entry: Column) -> Column:
    xor_sums = [total[name].bitwiseXOR(entry[name]) for name in ("digest", "check")]
    return _cell(total["place"], total["count"] + entry["count"], *xor_sums)


def _sum_entries(entries: Column) -> Column:
    """Aggregate entries by cell position into a sketch, dropping empty cells."""

    def sum_runs(ordered: Column, starts: Column) -> Column:
        def sum_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(starts, run_index + 1), F.size(ordered))
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1), ordered[start], _add_entry
            )

        return F.filter(
            F.transform(starts, sum_run),
            lambda cell: (cell["check"] != 0) | (cell["count"] != 0),
        )

    def find_run_starts(ordered: Column) -> Column:
        def index_if_run_start(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["place"].eqNullSafe(F.get(ordered, index - 1)["place"]), index
            )

        return F.array_compact(F.transform(ordered, index_if_run_start))

    return _let(
        F.sort_array(entries),
        lambda ordered: _let(
            find_run_starts(ordered), lambda starts: sum_runs(ordered, starts)
        ),
    )


def sketch(digests: Column, width: Column | int = INITIAL_WIDTH) -> Column:
    """Build a sketch of the paragraph digests with `width` cells per row."""
    return _sum_entries(
        F.flatten(
            F.transform(
                digests, lambda digest: _digest_entries(digest, F.lit(1), F.lit(width))
            )
        )
    )


def subtract_sketches(first: Column, second: Column) -> Column:
    """Return the difference of two sketches of the same width."""
    negated = F.transform(
        second,
        lambda cell: _cell(
            cell["place"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    return _sum_entries(F.concat(first, negated))


def peel(difference: Column, width: Column | int = INITIAL_WIDTH) -> Column:
    """Decode a sketch difference into a struct with the digest arrays `only_first` and `only_second`.

    The `complete` field is false if the sketches were too small, in which case the arrays are missing some digests.
    """

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["check"] == _checksum(cell["digest"])
        )

    def find_pure_digests(cells: Column) -> Column:
        def select_digests(pure: Column, count: int) -> Column:
            return F.array_distinct(
                F.filter(pure, lambda cell: cell["count"] == count)["digest"]
            )

        return _let(
            F.filter(cells, is_pure),
            lambda pure: F.array(select_digests(pure, 1), select_digests(pure, -1)),
        )

    def build_removals(digests: Column, count: int) -> Column:
        return F.flatten(
            F.transform(
                digests,
                lambda digest: _digest_entries(digest, F.lit(-count), F.lit(width)),
            )
        )

    def build_state(
        cells: Column, first: Column, second: Column, stalled: Column
    ) -> Column:
        return F.struct(
            cells.alias("cells"),
            first.alias("first"),
            second.alias("second"),
            stalled.alias("stuck"),
        )

    def remove_digests(state: Column, digests: Column) -> Column:
        stalled = F.size(F.flatten(digests)) == 0
        remaining = _sum_entries(
            F.concat(
                state["cells"],
                build_removals(digests[0], 1),
                build_removals(digests[1], -1),
            )
        )
        recovered = [
            F.concat(state["first"], digests[0]),
            F.concat(state["second"], digests[1]),
        ]
        return build_state(
            F.when(stalled, state["cells"]).otherwise(remaining), *recovered, stalled
        )

    def peel_once(state: Column, _: Column) -> Column:
        peeled = _let(
            find_pure_digests(state["cells"]),
            lambda digests: remove_digests(state, digests),
        )
        return F.when(state["stuck"] | (F.size(state["cells"]) == 0), state).otherwise(
            peeled
        )

    def finalize(state: Column) -> Column:
        return _diff_struct(
            F.sort_array(state["first"]),
            F.sort_array(state["second"]),
            F.size(state["cells"]) == 0,
        )

    initial_state = build_state(
        difference, _empty_digests(), _empty_digests(), F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_PEELS)), initial_state, peel_once, finalize
    )


def _empty_digests() -> Column:
    return F.array().cast("array<long>")


def _diff_struct(only_first: Column, only_second: Column, complete: Column) -> Column:
    return F.struct(
        only_first.alias("only_first"),
        only_second.alias("only_second"),
        complete.alias("complete"),
    )


def fingerprint(text: Column) -> Column:
    """Return a struct with the text's `sketch` (at most 48 cells) and the `digests` needed to build wider sketches.

    Texts with the same set of paragraphs have the same sketch. Null, empty or blank text has an empty sketch.
    """
    return _let(
        paragraph_digests(text),
        lambda digests: F.struct(
            sketch(digests).alias("sketch"), digests.alias("digests")
        ),
    )


def compare_fingerprints(first: Column, second: Column) -> Column:
    """Compare two fingerprints by subtracting and peeling, retrying at four times the width after each failure.

    Returns a struct with the paragraph digests `only_first` and `only_second`, the `width` they were decoded at, and
    `likeness`: the Jaccard similarity of the two paragraph sets, which is 1 if both are empty.
    """

    def reconcile(pair: Column) -> Column:
        sizes = [F.size(pair[side]["digests"]) for side in (0, 1)]

        def get_sketch(side: int, width: Column) -> Column:
            return F.when(width == INITIAL_WIDTH, pair[side]["sketch"]).otherwise(
                sketch(pair[side]["digests"], width)
            )

        def try_decode(state: Column, width: Column) -> Column:
            exceeds_capacity = F.abs(sizes[0] - sizes[1]) > 2 * width
            changes = peel(
                subtract_sketches(get_sketch(0, width), get_sketch(1, width)), width
            )
            next_state = F.struct(changes.alias("changes"), width.alias("width"))
            return F.when(
                state["changes"]["complete"] | exceeds_capacity, state
            ).otherwise(next_state)

        def finalize(state: Column) -> Column:
            changes = state["changes"]
            n_shared = sizes[0] - F.size(changes["only_first"])
            n_union = sizes[0] + F.size(changes["only_second"])
            jaccard = F.when(
                changes["complete"],
                F.coalesce(F.try_divide(n_shared, n_union), F.lit(1.0)),
            )
            diff_cols = [
                changes[name].alias(name) for name in ("only_first", "only_second")
            ]
            return F.struct(
                *diff_cols, state["width"].alias("width"), jaccard.alias("likeness")
            )

        widths = F.array(
            *[
                F.lit(INITIAL_WIDTH * WIDTH_GROWTH_FACTOR**n).cast("long")
                for n in range(MAX_ATTEMPTS)
            ]
        )
        empty_diff = _diff_struct(_empty_digests(), _empty_digests(), F.lit(False))
        return F.aggregate(
            widths,
            F.struct(empty_diff.alias("changes"), widths[0].alias("width")),
            try_decode,
            finalize,
        )

    return _let(F.array(first, second), reconcile)


def sketch_to_text(cells: Column) -> Column:
    """Serialize a sketch as `[place:count:digest:check,...]` with decimal values."""
    field_names = ("place", "count", "digest", "check")
    encoded_cells = F.transform(
        cells, lambda cell: F.concat_ws(":", *[cell[name] for name in field_names])
    )
    return F.concat(F.lit("["), F.array_join(encoded_cells, ","), F.lit("]"))


def sketch_from_text(text: Column) -> Column:
    """Parse a sketch serialized by `sketch_to_text`."""

    def parse_cell(fields: Column) -> Column:
        return _cell(fields[0], fields[1].cast("int"), fields[2], fields[3])

    encoded_cells = F.regexp_extract_all(text, F.lit(r"[-\d:]+"), 0)
    return F.transform(
        encoded_cells,
        lambda cell: _let(F.split(cell, ":").cast("array<long>"), parse_cell),
    )
