"""Image operators for small grids stored one image per row.

An image is a flat array column in row-major order (cell (y, x) at index
``y * width + x``). Because each row holds a whole image, neighbourhood
operations are array expressions evaluated per row inside the JVM: no cell
explosion and no shuffle, whatever the number of images. ``to_cells``
turns a result into one row per cell when a table of cells is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a lambda variable.

    Lambda bodies that mention an array expression several times would
    otherwise re-evaluate it for every element they visit.
    """
    return F.transform(F.array(value), fn)[0]


def valid_grid(c: Column, cells: int) -> Column:
    """Non-null array with exactly ``cells`` values, none NULL or NaN."""
    return c.isNotNull() & (F.size(c) == cells) & ~F.exists(c, lambda v: v.isNull() | F.isnan(v))


def as_doubles(c: Column) -> Column:
    return F.transform(c, lambda v: v.cast("double"))


def cell(img: Column, y, x, width: int) -> Column:
    """Value at (y, x); ``y`` and ``x`` may be columns or ints."""
    return img[(F.lit(y) if isinstance(y, int) else y) * width + (F.lit(x) if isinstance(x, int) else x)]


def positions(h0: int, h1: int, w0: int, w1: int) -> Column:
    """Array of (y, x) structs for y in [h0, h1], x in [w0, w1], row-major."""
    ys = F.sequence(F.lit(h0), F.lit(h1))
    return F.flatten(F.transform(ys, lambda y: F.transform(
        F.sequence(F.lit(w0), F.lit(w1)), lambda x: F.struct(y.alias("y"), x.alias("x")))))


def map_positions(img: Column, pos: Column, fn) -> Column:
    """Array of structs (y, x, **fn(img, y, x)) over the given positions."""
    return F.transform(pos, lambda p: F.struct(p["y"].alias("y"), p["x"].alias("x"),
                                               *[v.alias(k) for k, v in fn(img, p["y"], p["x"]).items()]))


def weighted_sum(img: Column, y: Column, x: Column, kernel: Sequence[Sequence[float]], width: int,
                 flip: bool) -> Column:
    """Sum of kernel weights times neighbours; true convolution when ``flip``."""
    r = len(kernel) // 2
    total = F.lit(0.0)
    for i, row in enumerate(kernel):
        for j, w in enumerate(row):
            if w == 0:
                continue
            a, b = i - r, j - r
            dy, dx = (-a, -b) if flip else (a, b)
            total = total + F.lit(float(w)) * cell(img, y + dy, x + dx, width)
    return total


def convolve(img: Column, kernel: Sequence[Sequence[float]], height: int, width: int,
             centre: bool = True) -> Column:
    """Valid-border 2-D true convolution (kernel flipped both ways): array of (y, x, value).

    Output (i, j) for i in 0..height-kh, j in 0..width-kw is
    sum_ab K[a][b] * cell(i + kh - 1 - a, j + kw - 1 - b). With ``centre`` the
    position is reported at the kernel centre (i + kh div 2, j + kw div 2),
    the natural coordinate for odd kernels; otherwise at (i, j).
    """
    kh, kw = len(kernel), len(kernel[0])
    oy, ox = (kh // 2, kw // 2) if centre else (0, 0)

    def fn(im, y, x):
        total = F.lit(0.0)
        for a, row in enumerate(kernel):
            for b, w in enumerate(row):
                if w != 0:
                    total = total + F.lit(float(w)) * cell(im, y - oy + kh - 1 - a, x - ox + kw - 1 - b, width)
        return {"value": total}
    return map_positions(img, positions(oy, height - kh + oy, ox, width - kw + ox), fn)


# Sobel derivative kernels (horizontal then vertical gradient), applied as correlation.
SOBEL_X = ((-1, 0, 1), (-2, 0, 2), (-1, 0, 1))
SOBEL_Y = ((-1, -2, -1), (0, 0, 0), (1, 2, 1))


# Roberts cross kernels (2 x 2 diagonal differences), applied as correlation from the top-left cell.
ROBERTS_A = ((1, 0), (0, -1))
ROBERTS_B = ((0, 1), (-1, 0))


def roberts_magnitude(img: Column, height: int, width: int) -> Column:
    """sqrt((ga^2 + gb^2) / 2) for every 2 x 2 window, reported at its top-left cell."""
    def fn(im, y, x):
        ga = cell(im, y, x, width) - cell(im, y + 1, x + 1, width)
        gb = cell(im, y, x + 1, width) - cell(im, y + 1, x, width)
        return {"magnitude": F.sqrt((ga * ga + gb * gb) / 2)}
    return map_positions(img, positions(0, height - 2, 0, width - 2), fn)


def sobel_magnitude(img: Column, height: int, width: int) -> Column:
    """sqrt((gx^2 + gy^2) / 2) at every interior cell."""
    def fn(im, y, x):
        gx = weighted_sum(im, y, x, SOBEL_X, width, False)
        gy = weighted_sum(im, y, x, SOBEL_Y, width, False)
        return {"magnitude": F.sqrt((gx * gx + gy * gy) / 2)}
    return map_positions(img, positions(1, height - 2, 1, width - 2), fn)


def neighbourhood(img: Column, y: Column, x: Column, radius: int, width: int) -> Column:
    return F.array(*[cell(img, y + a, x + b, width) for a in range(-radius, radius + 1)
                     for b in range(-radius, radius + 1)])


def rank_filter(img: Column, height: int, width: int, radius: int = 1) -> Column:
    """Median (middle order statistic) and mean of each interior square neighbourhood."""
    k = (2 * radius + 1) ** 2

    def stats(nb):
        return F.struct(F.array_sort(nb)[k // 2].alias("median"),
                        (F.aggregate(nb, F.lit(0.0), lambda acc, v: acc + v) / k).alias("mean"))

    def fn(im, y, x):
        s = let(neighbourhood(im, y, x, radius, width), stats)
        return {"median": s["median"], "mean": s["mean"]}
    return map_positions(img, positions(radius, height - 1 - radius, radius, width - 1 - radius), fn)


def disk(radius: int) -> list[tuple[int, int]]:
    """Offsets (dy, dx) of the cells at most ``radius`` away."""
    reach = range(-radius, radius + 1)
    return [(y, x) for y in reach for x in reach if y * y + x * x <= radius * radius]


def neighbourhoods(img: Column, height: int, width: int, offsets: Sequence[tuple[int, int]], border: str = "clip") -> Column:
    """For every cell in order, the array of its neighbours at ``offsets``.

    Beyond the grid's edge, ``clip`` leaves neighbours out and ``mirror``
    reflects the grid, its edge cells repeated.
    """
    def place(i: int, size: int) -> int | None:
        if border == "clip":
            return i if 0 <= i < size else None
        i %= 2 * size
        return min(i, 2 * size - 1 - i)

    def near(y: int, x: int) -> list[int]:
        found = ((place(y + dy, height), place(x + dx, width)) for dy, dx in offsets)
        return [a * width + b for a, b in found if a is not None and b is not None]

    lists = ", ".join(f"array({', '.join(map(str, near(y, x)))})" for y in range(height) for x in range(width))
    return F.transform(F.expr(f"array({lists})"), lambda places: F.transform(places, lambda i: F.get(img, i)))


def median_filter(img: Column, height: int, width: int, offsets: Sequence[tuple[int, int]]) -> Column:
    """Median over each cell's neighbourhood inside the grid; of an even number of values, the larger middle one.

    Missing cells count as the largest values. Only grids that have some need
    ``array_sort``, which puts them last but compares values through a lambda and
    takes several times as long as ``sort_array``.
    """
    def medians(ordered) -> Column:
        return F.transform(neighbourhoods(img, height, width, offsets), lambda near: F.get(
            ordered(near), F.floor(F.size(near) / 2).cast("int")))

    complete = (F.size(img) >= height * width) & ~F.exists(img, F.isnull)
    return F.when(complete, medians(F.sort_array)).otherwise(medians(F.array_sort))


def convolve_mirrored(img: Column, kernel: Sequence[Sequence[float]], height: int, width: int) -> Column:
    """True convolution with an odd-sided kernel that keeps the grid's size; the grid is mirrored at its border."""
    ry, rx = len(kernel) // 2, len(kernel[0]) // 2
    terms = [((ry - a, rx - b), float(w)) for a, row in enumerate(kernel) for b, w in enumerate(row)]
    weights = F.array(*(F.lit(w) for _, w in terms))
    return F.transform(neighbourhoods(img, height, width, [o for o, _ in terms], "mirror"), lambda near: F.aggregate(
        F.zip_with(near, weights, lambda v, w: v * w), F.lit(0.0), lambda total, v: total + v))


def salt_and_pepper(img: Column, draw, share: float, low: float, high: float) -> Column:
    """Replace values by ``low`` or ``high`` where ``draw(i)``, uniform in [0, 1), falls below or above ``share`` from an end."""
    return F.transform(img, lambda v, i: let(draw(i), lambda u: F.when(u > 1 - share, F.lit(high)).when(
        u < share, F.lit(low)).otherwise(v)))


def mask_cells(img: Column, width: int, inside, fill: float) -> Column:
    """Overwrite the cells for which ``inside(value, y, x)`` holds with ``fill``."""
    return F.transform(img, lambda v, i: F.when(
        inside(v, F.floor(i / width).cast("int"), (i % width).cast("int")), F.lit(fill)).otherwise(v))


def channels_last(img: Column, channels: int, cells: int) -> Column:
    """Channel-first values (all of one channel, then the next) as channel-last ones (all channels of one cell, then the next)."""
    return F.transform(F.sequence(F.lit(0), F.lit(channels * cells - 1)), lambda i: F.get(
        img, (i % channels * cells + F.floor(i / channels)).cast("int")))


def channels_first(img: Column, channels: int, cells: int) -> Column:
    """Undo :func:`channels_last`."""
    return channels_last(img, cells, channels)


def warp(img: Column, height: int, width: int, channels: int, matrix: Column) -> Column:
    """Apply one affine map to all channels of a channel-first image.

    ``matrix`` is a struct (yy, yx, y0, xy, xx, x0) that leads from a result
    cell to its source, both relative to the centre. Empty cells take the
    nearest cell's value.
    """
    cells, cy, cx = height * width, (height - 1) / 2, (width - 1) / 2

    def nearest(place: Column, size: int) -> Column:
        return F.least(F.greatest(F.round(place), F.lit(0)), F.lit(size - 1)).cast("int")

    def source(i: Column) -> Column:
        y, x = F.floor(i % cells / width) - cy, i % width - cx
        sy = nearest(matrix["yy"] * y + matrix["yx"] * x + matrix["y0"] + cy, height)
        sx = nearest(matrix["xy"] * y + matrix["xx"] * x + matrix["x0"] + cx, width)
        return F.get(img, (F.floor(i / cells) * cells + sy * width + sx).cast("int"))

    return F.transform(F.sequence(F.lit(0), F.lit(channels * cells - 1)), source)


def pool(img: Column, size: int, height: int, width: int) -> Column:
    """Max and mean over non-overlapping ``size`` x ``size`` tiles: (ty, tx, max_value, mean_value)."""
    tiles = positions(0, height // size - 1, 0, width // size - 1)

    def stats(vals):
        return F.struct(F.array_max(vals).alias("mx"),
                        (F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v) / (size * size)).alias("mn"))

    def fn(im, ty, tx):
        s = let(F.array(*[cell(im, ty * size + a, tx * size + b, width) for a in range(size) for b in range(size)]),
                stats)
        return {"max_value": s["mx"], "mean_value": s["mn"]}
    return F.transform(map_positions(img, tiles, fn), lambda s: F.struct(
        s["y"].alias("ty"), s["x"].alias("tx"), s["max_value"].alias("max_value"), s["mean_value"].alias("mean_value")))


def array_mean(c: Column) -> Column:
    return F.aggregate(c, F.lit(0.0), lambda acc, v: acc + v) / F.size(c)


def histogram(img: Column, bins: int, lo: float, hi: float) -> Column:
    """Counts in ``bins`` equal-width bins over [lo, hi], last bin closed, outside values ignored."""
    width = (hi - lo) / bins
    idx = F.transform(img, lambda v: F.when((v >= lo) & (v <= hi),
                                            F.least(F.floor((v - lo) / width), F.lit(bins - 1))))
    return F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                       lambda b: F.size(F.filter(idx, lambda i: i == b)).cast("bigint"))


def _with_range(img: Column, fn) -> Column:
    return let(F.struct(img.alias("img"), F.array_min(img).alias("lo"), F.array_max(img).alias("hi")),
               lambda r: fn(r["img"], r["lo"], r["hi"]))


def rescale(img: Column) -> Column:
    """(v - min) / (max - min) per image; 0 everywhere for a constant image."""
    return _with_range(img, lambda im, lo, hi: F.transform(
        im, lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))))


def equalize(img: Column, bins: int = 256) -> Column:
    """Each cell mapped to the share of its image's cells in the same or a lower bin."""
    def bin_of(im, lo, hi):
        return F.transform(im, lambda v: F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor((v - lo) / (hi - lo) * bins), F.lit(bins - 1))))
    return let(_with_range(img, bin_of), lambda b: F.transform(
        b, lambda own: F.size(F.filter(b, lambda o: o <= own)) / F.size(b)))


def template_scores(img: Column, template: Sequence[Sequence[float]], height: int, width: int) -> Column:
    """Normalised cross-correlation at every valid offset: (y, x, score); NULL for a flat window."""
    th, tw = len(template), len(template[0])
    flat = [float(v) for row in template for v in row]
    tmean = sum(flat) / len(flat)
    tc = F.array(*[F.lit(v - tmean) for v in flat])
    tss = sum((v - tmean) ** 2 for v in flat)
    n = len(flat)

    def score(win):
        def centred(wc):
            num = F.aggregate(F.zip_with(wc, tc, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
            wss = F.aggregate(wc, F.lit(0.0), lambda acc, v: acc + v * v)
            return F.when(wss > 0, num / F.sqrt(wss * tss))
        mean = F.aggregate(win, F.lit(0.0), lambda acc, v: acc + v) / n
        return let(F.transform(win, lambda v: v - mean), centred)

    def fn(im, oy, ox):
        win = F.array(*[cell(im, oy + a, ox + b, width) for a in range(th) for b in range(tw)])
        return {"score": let(win, score)}
    return map_positions(img, positions(0, height - th, 0, width - tw), fn)


def nearest_resize(img: Column, height: int, width: int, out_h: int, out_w: int) -> Column:
    def fn(im, y, x):
        return {"value": cell(im, F.floor(y * height / out_h).cast("int"), F.floor(x * width / out_w).cast("int"), width)}
    return map_positions(img, positions(0, out_h - 1, 0, out_w - 1), fn)


def to_arrays(cells: DataFrame, image: str, y: str = "y", x: str = "x", value: str = "value") -> DataFrame:
    """Cell table back to one row-major array per image (cells of one image are bounded by its size)."""
    packed = F.array_sort(F.collect_list(F.struct(F.col(y).alias("y"), F.col(x).alias("x"), F.col(value).alias("v"))))
    return cells.groupBy(image).agg(F.transform(packed, lambda s: s["v"]).alias("img"))


def to_cells(img: Column, width: int) -> Column:
    """Array of (y, x, value) for every cell, for exploding into a cell table."""
    return F.transform(img, lambda v, i: F.struct(F.floor(i / width).cast("int").alias("y"),
                                                  (i % width).cast("int").alias("x"), v.alias("value")))


# Luma weights for grey conversion (red, green, blue).
GREY_WEIGHTS = (0.299, 0.587, 0.114)


def mix_channels(channels: Sequence[Column], weights: Sequence[float] = GREY_WEIGHTS) -> Column:
    """Weighted sum of equally shaped channel arrays (grey conversion, or one channel with a 1 weight)."""
    out = F.transform(channels[0], lambda v: v * weights[0])
    for ch, w in zip(channels[1:], weights[1:]):
        out = F.zip_with(out, ch, lambda a, b: a + b * w)
    return out


def transform_arrays(c: Column, op: str, arg=None) -> Column:
    """One operation on ragged arrays, given by name with its argument.

    'add' and 'mul' by a number, 'substring' (start, length) of each text,
    'slice' (start, length), 'concat' with another array, 'tile' (times).
    """
    if op == "add":
        return F.transform(c, lambda v: v + arg)
    if op == "mul":
        return F.transform(c, lambda v: v * arg)
    if op == "substring":
        return F.transform(c, lambda v: F.substring(v, *arg))
    if op == "concat":
        return F.concat(c, arg)
    if op == "slice":
        return F.slice(c, arg[0], arg[1])
    if op == "tile":
        return F.flatten(F.array_repeat(c, arg))
    raise ValueError(f"unknown array op {op!r}")


def reduce_array(c: Column, fn: str = "sum") -> Column:
    """Sum or mean of one row's array."""
    total = F.aggregate(c, F.lit(0.0), lambda acc, v: acc + v)
    return total if fn == "sum" else total / F.size(c)
