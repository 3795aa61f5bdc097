"""Segmenting words into pieces with joins: a relational lattice, and Viterbi as a fold."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arrays import let
from cartcast.functions.sql import array, columns, number, struct
from cartcast.llm.piece_model import (
    FINISHED,
    NO_PIECE,
    NORMAL,
    POSITION_INCREMENT,
    POSITION_BITS,
    PieceModel,
)

MAX_WORD_CHARS = 1 << POSITION_BITS


class _PathExpressions(NamedTuple):
    """SQL for paths that compare by cost: the `empty` one, `{}` `extended` by `edge`, and the
    `ids` along `path`."""

    empty: str
    extended: str
    ids: str


def build_lattice(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add to distinct `words` their `edges`: (stop, size, id, cost) of every piece they contain.

    Every character is an edge, with a negative id if it has no piece, so a path always exists.
    The piece table is as large as the vocabulary, whatever the corpus, and is broadcast.
    """
    longest = max(map(len, model.ids_of(NORMAL)))
    pieces = words.sparkSession.createDataFrame(model.piece_table())
    edge = "struct(stop, size, coalesce(id, -stop) AS id, cost)"
    return (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr("*", f"explode(sequence(1, least(stop, {longest}))) AS size")
        .withColumn("piece", F.expr("substring(word, stop - size + 1, size)"))
        .join(F.broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR size = 1")
        .groupBy(*words.columns)
        .agg(*columns(edges=f"sort_array(collect_list({edge}))"))
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` of each of the distinct `words`, of 1 to `MAX_WORD_CHARS` characters."""
    byte_at = "int(conv(hex(substring(bytes, at, 1)), 16, 10))"
    byte_ids = f"{array(map(str, model.byte_ids()))}[{byte_at}]"
    fallback = let(
        "bytes",
        "binary(substring(word, -id, 1))",
        f"transform(sequence(1, length(bytes)), at -> {byte_ids})",
    )
    path = _viterbi_path(
        _bpe_path_expressions() if model.is_bpe else _unigram_path_expressions(model)
    )
    ids = f"flatten(transform({path}, id -> if(id < 0, {fallback}, array(id))))"
    return build_lattice(words, model).selectExpr(*words.columns, f"{ids} AS ids")


def _viterbi_path(paths: _PathExpressions) -> str:
    """Viterbi over `edges`, keeping the best path to `here` and to each position `before` it.

    A position's shortest edge comes first and opens it; its longer edges may then improve it.
    """
    opened = struct(
        here=paths.extended.format("best.here"),
        before="flatten(array(array(best.here), best.before))",
    )
    rival = paths.extended.format("best.before[edge.size - 1]")
    improved = struct(here=f"least(best.here, {rival})", before="best.before")
    start = struct(here=paths.empty, before=f"array({paths.empty})")
    best = f"aggregate(edges, {start}, (best, edge) -> if(edge.size = 1, {opened}, {improved}))"
    return let("path", f"{best}.here", paths.ids)


def _unigram_path_expressions(model: PieceModel) -> _PathExpressions:
    cost = f"{{0}}.cost + coalesce(edge.cost, {number(model.unknown_cost())})"
    return _PathExpressions(
        empty=struct(cost="0D", ids="CAST(array() AS array<int>)"),
        extended=struct(cost=cost, ids="array_append({0}.ids, edge.id)"),
        ids="path.ids",
    )


def _bpe_path_expressions() -> _PathExpressions:
    merges = f"coalesce(edge.cost, array({FINISHED | NO_PIECE << POSITION_BITS}L))"
    placed = f"transform({merges}, merge -> merge + (edge.stop - edge.size) * {POSITION_INCREMENT}L)"
    piece_id = f"shiftright(done, {POSITION_BITS}) & {NO_PIECE}"
    place = f"done & {MAX_WORD_CHARS - 1}"
    edge_id = f"int(if(({piece_id}) = {NO_PIECE}, -1 - ({place}), {piece_id}))"
    return _PathExpressions(
        empty="CAST(array() AS array<bigint>)",
        extended=f"sort_array(flatten(array({{0}}, {placed})))",
        ids=f"transform(filter(path, done -> done >= {FINISHED}L), done -> {edge_id})",
    )
