"""SimHash (Charikar, 2002) of sliding windows, and a multi-index for Hamming search (Norouzi et al., 2012), in SQL."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

from riskloom.functions.expressions import array, literal
from riskloom.llm.joins import join_lookup


@dataclass(frozen=True)
class HammingConfig:
    """Hamming search settings. Fingerprints within ``radius`` bits differ by at most ``radius // blocks`` in some block."""

    radius: int = 3
    blocks: int = 4

    def _block_masks(self) -> list[tuple[int, int]]:
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        return [
            (start, 2 ** (stop - start) - 1) for start, stop in pairwise(boundaries)
        ]

    def variants(self) -> list[dict[str, int]]:
        """Return every combination of block and bit-flip mask within the per-block radius."""
        return [
            {"block": block, "flips": sum(1 << bit for bit in flipped_bits)}
            for block, (_, mask) in enumerate(self._block_masks())
            for n_flips in range(self.radius // self.blocks + 1)
            for flipped_bits in combinations(range(mask.bit_length()), n_flips)
        ]

    def block_keys(self) -> str:
        """Build a SQL array of join keys, one per ``fingerprint`` block, with the block's value in the low bits."""
        block_bits = -(-64 // self.blocks)
        return array(
            f"{block << block_bits}L | (shiftright(fingerprint, {start}) & {mask}L)"
            for block, (start, mask) in enumerate(self._block_masks())
        )


def compute_window_fingerprints(texts_df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per sliding window of ``width`` words, adding its offset ``at`` and ``fingerprint``.

    Each fingerprint bit is a majority vote over the window's word hashes. Words of up to three bytes are salted with
    their position in the window: they are so common that they would otherwise make all fingerprints similar.
    """
    starts_expr = f"explode(IF(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)) AS at"
    hash_exprs = {
        f"hash_{offset}": f"xxhash64(words[at + {offset}], IF(octet_length(words[at + {offset}]) > 3, 0, {offset}))"
        for offset in range(width)
    }
    majority_expr = " | ".join(
        f"({' & '.join(subset)})" for subset in combinations(hash_exprs, width // 2 + 1)
    )
    hashed_df = texts_df.selectExpr("*", starts_expr).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in hash_exprs.items())
    )
    return hashed_df.selectExpr(
        *texts_df.columns, "at", f"{majority_expr} AS fingerprint"
    )


def join_within_radius(
    windows_df: DataFrame, reference_df: DataFrame, config: HammingConfig
) -> DataFrame:
    """Join windows to reference rows whose ``fingerprint`` is within the Hamming radius. Pairs may be duplicated."""
    index_df = reference_df.selectExpr("*", f"inline({literal(config.variants())})")
    index_df = index_df.selectExpr(
        *reference_df.columns, f"{config.block_keys()}[block] ^ flips AS key"
    )
    probes_df = windows_df.selectExpr("*", f"explode({config.block_keys()}) AS key")
    candidates_df = join_lookup(
        probes_df, index_df.withColumnRenamed("fingerprint", "indexed"), "key"
    )
    return candidates_df.filter(f"bit_count(fingerprint ^ indexed) <= {config.radius}")
