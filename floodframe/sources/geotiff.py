"""Distributed ingest of GeoTIFF rasters into the grid and cell tables.

Two steps, both on the executors:

1. ``raster_grid_catalog``: one task per file reads only the TIFF header (the first
   IFD and the GeoTIFF tags) and returns one grid row: size, affine transform
   ``a..f`` and the declared no-data value.
2. ``raster_cell_scan``: the header also lists the file's strips or tiles; each block
   becomes one row, the blocks are spread over the cluster, and each task reads and
   decodes its blocks with NumPy and zlib, emitting ``(raster_id, grid_row, grid_col,
   value)``.  No task ever holds a whole raster.

Supported: band 1 of single- or multi-sample images, strips or tiles, no
compression or Deflate (with or without the horizontal or floating-point
predictor), unsigned, signed or floating samples of 8 to 64 bits, either byte
order.  Anything else raises a clear error.  Files are opened with plain file I/O,
so the paths must be visible to every executor (a shared mount).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# TIFF and GeoTIFF tag numbers used here.
TAG_WIDTH = 256
TAG_HEIGHT = 257
TAG_BITS = 258
TAG_COMPRESSION = 259
TAG_STRIP_OFFSETS = 273
TAG_SAMPLES = 277
TAG_ROWS_PER_STRIP = 278
TAG_STRIP_BYTES = 279
TAG_PLANAR = 284
TAG_PREDICTOR = 317
TAG_TILE_WIDTH = 322
TAG_TILE_LENGTH = 323
TAG_TILE_OFFSETS = 324
TAG_TILE_BYTES = 325
TAG_SAMPLE_FORMAT = 339
TAG_PIXEL_SCALE = 33550
TAG_TIEPOINT = 33922
TAG_TRANSFORMATION = 34264
TAG_GDAL_NODATA = 42113

COMPRESSION_NONE = 1
COMPRESSION_DEFLATE = (8, 32946)

# TIFF field type -> (struct code, size in bytes).
FIELD_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 5: ("II", 8), 6: ("b", 1),
               7: ("B", 1), 8: ("h", 2), 9: ("i", 4), 10: ("ii", 8), 11: ("f", 4), 12: ("d", 8),
               16: ("Q", 8), 17: ("q", 8)}

GRID_SCHEMA = ("raster_id string, file_path string, height bigint, width bigint, a double, "
               "b double, c double, d double, e double, f double, nodata double")
BLOCK_SCHEMA = ("raster_id string, file_path string, offset bigint, byte_count bigint, "
                "row0 bigint, col0 bigint, block_rows bigint, block_cols bigint, height bigint, "
                "width bigint, dtype string, samples bigint, compression bigint, predictor bigint")
CELL_SCHEMA = "raster_id string, grid_row bigint, grid_col bigint, value double"


class UnsupportedRaster(ValueError):
    """The file uses a TIFF feature this reader does not decode."""


def raster_id_of(path: str) -> str:
    return os.path.splitext(os.path.basename(path))[0]


def read_header(path: str) -> dict:
    """Tags of the first image directory (classic TIFF and BigTIFF)."""
    with open(path, "rb") as fh:
        head = fh.read(16)
        order = {b"II": "<", b"MM": ">"}.get(head[:2])
        if order is None:
            raise UnsupportedRaster(f"{path}: not a TIFF file")
        magic = struct.unpack(order + "H", head[2:4])[0]
        if magic == 42:
            big, ifd = False, struct.unpack(order + "I", head[4:8])[0]
        elif magic == 43:
            big, ifd = True, struct.unpack(order + "Q", head[8:16])[0]
        else:
            raise UnsupportedRaster(f"{path}: unknown TIFF version {magic}")
        fh.seek(ifd)
        count_fmt, entry_size = ("Q", 20) if big else ("H", 12)
        n = struct.unpack(order + count_fmt, fh.read(8 if big else 2))[0]
        entries = fh.read(n * entry_size)
        tags = {}
        for i in range(n):
            e = entries[i * entry_size:(i + 1) * entry_size]
            if big:
                tag, typ, cnt = struct.unpack(order + "HHQ", e[:12])
                inline, raw = 8, e[12:20]
            else:
                tag, typ, cnt = struct.unpack(order + "HHI", e[:8])
                inline, raw = 4, e[8:12]
            if typ not in FIELD_TYPES:
                continue
            code, size = FIELD_TYPES[typ]
            total = size * cnt
            if total <= inline:
                data = raw[:total]
            else:
                off = struct.unpack(order + ("Q" if big else "I"), raw[:8 if big else 4])[0]
                pos = fh.tell()
                fh.seek(off)
                data = fh.read(total)
                fh.seek(pos)
            if typ == 2:
                tags[tag] = data.rstrip(b"\0").decode("ascii", "replace")
            else:
                vals = struct.unpack(order + code[0] * (cnt * len(code)), data)
                if typ in (5, 10):
                    vals = tuple(vals[k] / vals[k + 1] if vals[k + 1] else float("nan")
                                 for k in range(0, len(vals), 2))
                tags[tag] = vals
    tags["_order"] = order
    return tags


def _first(tags: dict, tag: int, default=None):
    v = tags.get(tag)
    return v[0] if isinstance(v, tuple) and v else default


def sample_dtype(tags: dict) -> np.dtype:
    bits = _first(tags, TAG_BITS, 1)
    fmt = _first(tags, TAG_SAMPLE_FORMAT, 1)
    kind = {1: "u", 2: "i", 3: "f"}.get(fmt)
    if kind is None or bits not in (8, 16, 32, 64) or (kind == "f" and bits < 32):
        raise UnsupportedRaster(f"sample format {fmt} with {bits} bits is not supported")
    return np.dtype(f"{tags['_order']}{kind}{bits // 8}")


def transform(tags: dict) -> tuple[float, float, float, float, float, float]:
    """``(a, b, c, d, e, f)`` with x = a*col + b*row + c and y = d*col + e*row + f."""
    m = tags.get(TAG_TRANSFORMATION)
    if m and len(m) >= 8:
        return (m[0], m[1], m[3], m[4], m[5], m[7])
    scale, tie = tags.get(TAG_PIXEL_SCALE), tags.get(TAG_TIEPOINT)
    if scale and tie and len(tie) >= 6:
        sx, sy = scale[0], scale[1]
        i, j, x, y = tie[0], tie[1], tie[3], tie[4]
        return (sx, 0.0, x - i * sx, 0.0, -sy, y + j * sy)
    raise UnsupportedRaster("no georeference (ModelTransformation or PixelScale + Tiepoint)")


def nodata(tags: dict) -> float | None:
    text = tags.get(TAG_GDAL_NODATA)
    if not text:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def grid_row(path: str) -> dict:
    tags = read_header(path)
    a, b, c, d, e, f = transform(tags)
    return {"raster_id": raster_id_of(path), "file_path": path,
            "height": int(_first(tags, TAG_HEIGHT)), "width": int(_first(tags, TAG_WIDTH)),
            "a": a, "b": b, "c": c, "d": d, "e": e, "f": f, "nodata": nodata(tags)}


def blocks(path: str) -> list[dict]:
    """One entry per strip or tile of band 1."""
    tags = read_header(path)
    height, width = int(_first(tags, TAG_HEIGHT)), int(_first(tags, TAG_WIDTH))
    samples = int(_first(tags, TAG_SAMPLES, 1))
    planar = int(_first(tags, TAG_PLANAR, 1))
    compression = int(_first(tags, TAG_COMPRESSION, 1))
    if compression != COMPRESSION_NONE and compression not in COMPRESSION_DEFLATE:
        raise UnsupportedRaster(f"{path}: compression {compression} is not supported")
    predictor = int(_first(tags, TAG_PREDICTOR, 1))
    dtype = sample_dtype(tags).str
    common = {"raster_id": raster_id_of(path), "file_path": path, "height": height, "width": width,
              "dtype": dtype, "samples": samples if planar == 1 else 1,
              "compression": compression, "predictor": predictor}
    out = []
    if TAG_TILE_OFFSETS in tags:
        tw, tl = int(_first(tags, TAG_TILE_WIDTH)), int(_first(tags, TAG_TILE_LENGTH))
        across = -(-width // tw)
        down = -(-height // tl)
        offs, sizes = tags[TAG_TILE_OFFSETS], tags[TAG_TILE_BYTES]
        for k in range(across * down):
            out.append({**common, "offset": offs[k], "byte_count": sizes[k],
                        "row0": (k // across) * tl, "col0": (k % across) * tw,
                        "block_rows": tl, "block_cols": tw})
    else:
        rps = int(_first(tags, TAG_ROWS_PER_STRIP, height))
        offs, sizes = tags[TAG_STRIP_OFFSETS], tags[TAG_STRIP_BYTES]
        for k in range(-(-height // rps)):
            out.append({**common, "offset": offs[k], "byte_count": sizes[k], "row0": k * rps,
                        "col0": 0, "block_rows": min(rps, height - k * rps), "block_cols": width})
    return out


def decode_block(raw: bytes, blk: dict) -> np.ndarray:
    """Band-1 values of one block as a ``(block_rows, block_cols)`` array."""
    dtype = np.dtype(blk["dtype"])
    if blk["compression"] in COMPRESSION_DEFLATE:
        raw = zlib.decompress(raw)
    rows, cols, spp = int(blk["block_rows"]), int(blk["block_cols"]), int(blk["samples"])
    need = rows * cols * spp * dtype.itemsize
    buf = np.frombuffer(raw[:need], dtype=np.uint8)
    if buf.size < need:
        buf = np.concatenate([buf, np.zeros(need - buf.size, dtype=np.uint8)])
    predictor = int(blk["predictor"])
    if predictor == 2:
        arr = buf.view(dtype).reshape(rows, cols, spp).astype(dtype.newbyteorder("="))
        arr = np.cumsum(arr, axis=1, dtype=arr.dtype)
        return arr[:, :, 0]
    if predictor == 3:
        size = dtype.itemsize
        b = buf.reshape(rows, cols * spp * size).astype(np.uint8)
        b = np.cumsum(b, axis=1, dtype=np.uint8)
        # Byte planes are stored most significant first, whatever the file's byte order.
        b = b.reshape(rows, size, cols * spp).transpose(0, 2, 1)
        arr = np.ascontiguousarray(b).view(np.dtype(">" + dtype.str[1:])).reshape(rows, cols, spp)
        return arr[:, :, 0]
    if predictor != 1:
        raise UnsupportedRaster(f"predictor {predictor} is not supported")
    return buf.view(dtype).reshape(rows, cols, spp)[:, :, 0]


def _grid_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame([grid_row(p) for p in pdf["path"]])


def _block_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [b for p in pdf["path"] for b in blocks(p)]
        if rows:
            yield pd.DataFrame(rows)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for blk in pdf.to_dict("records"):
            with open(blk["file_path"], "rb") as fh:
                fh.seek(int(blk["offset"]))
                raw = fh.read(int(blk["byte_count"]))
            values = decode_block(raw, blk)
            rows = min(int(blk["block_rows"]), int(blk["height"]) - int(blk["row0"]))
            cols = min(int(blk["block_cols"]), int(blk["width"]) - int(blk["col0"]))
            values = values[:rows, :cols].astype(np.float64)
            rr, cc = np.meshgrid(np.arange(rows) + int(blk["row0"]), np.arange(cols) + int(blk["col0"]),
                                 indexing="ij")
            yield pd.DataFrame({"raster_id": blk["raster_id"], "grid_row": rr.ravel().astype(np.int64),
                                "grid_col": cc.ravel().astype(np.int64), "value": values.ravel()})


def _paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in paths], "path string").repartition(
        max(1, min(len(paths), spark.sparkContext.defaultParallelism)))


def raster_grid_catalog(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One grid row per file: ``raster_id, file_path, height, width, a..f, nodata``."""
    return _paths(spark, paths).mapInPandas(_grid_rows, GRID_SCHEMA)


def raster_cell_scan(spark: SparkSession, paths: list[str], partitions: int | None = None) -> DataFrame:
    """Every cell of band 1 of every file: ``raster_id, grid_row, grid_col, value``.

    Blocks are spread over ``partitions`` tasks (default: the shuffle partition count).
    NaN samples come out as null (a missing value); the no-data value is kept as stored.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = _paths(spark, paths).mapInPandas(_block_rows, BLOCK_SCHEMA)
    spread = listed.repartition(n, F.col("file_path"), F.col("offset"))
    return spread.mapInPandas(_cells, CELL_SCHEMA)
