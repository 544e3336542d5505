"""Brute-force reference implementations of computations that are hard to express in SQL."""

from __future__ import annotations

import itertools
import warnings

import numpy as np


def clipped_line(
    times: np.ndarray, values: np.ndarray, n_sigma: float, min_threshold: float
) -> dict:
    n_points, n_passes = len(values), 0
    while True:
        elapsed = times - times.min()
        coeffs = (
            np.polyfit(elapsed, values, 1) if elapsed.any() else [0.0, values.mean()]
        )
        residuals = abs(values - np.polyval(coeffs, elapsed))
        rms = float(np.sqrt(np.mean(residuals**2)))
        is_inlier = residuals <= max(min_threshold, n_sigma * rms)
        if is_inlier.all():
            fit = {"mean": float(values.mean()), "slope": float(coeffs[0]), "rms": rms}
            return {
                "n_points": n_points,
                "n_kept": len(values),
                "n_passes": n_passes,
                **fit,
            }
        times = times[is_inlier]
        values = values[is_inlier]
        n_passes = n_passes + 1


def estimate_background(pixels: np.ndarray) -> dict:
    values = pixels[~np.isnan(pixels)].astype(float)
    fit = clipped_line(np.zeros(len(values)), values, 3, 0)
    field_mapping = {
        "n_pixels": "n_points",
        "n_kept": "n_kept",
        "sky": "mean",
        "noise": "rms",
        "n_rounds": "n_passes",
    }
    return {name: fit[fit_key] for name, fit_key in field_mapping.items()}


def assemble_exposure(tiles: list[dict]) -> np.ndarray:
    """Assemble an exposure from its complete tiles, filling gaps with NaN."""
    pixels = np.full(
        [16 * max(tile[axis] + 1 for tile in tiles) for axis in ("tile_y", "tile_x")],
        np.nan,
    )
    for tile in tiles:
        region = pixels[16 * tile["tile_y"] :, 16 * tile["tile_x"] :][
            : tile["height"], : tile["width"]
        ]
        region[:] = np.array(tile["pixels"], float).reshape(region.shape)
    return pixels


def find_sources(pixels: np.ndarray, detections: list[dict]) -> list[dict]:
    """Find sources as connected components of above-threshold pixels, using flood fill."""
    background = estimate_background(pixels)
    sources = []
    signal = pixels - background["sky"]
    unvisited = set(
        map(tuple, np.argwhere(signal > 3 * background["noise"] + 1e-6).tolist())
    )
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbours = unvisited & set(
                itertools.product((y - 1, y, y + 1), (x - 1, x, x + 1))
            )
            component += neighbours
            unvisited -= neighbours
        ys, xs = np.array(sorted(component)).T
        fluxes = signal[ys, xs]
        peak_index = signal[ys, xs].argmax()
        matches = [
            row
            for row in detections
            if (np.floor(row["y"] + 0.5), np.floor(row["x"] + 0.5)) in component
        ]
        sources.append(
            {
                **{
                    "peak_x": xs[peak_index],
                    "peak_y": ys[peak_index],
                    "n_pixels": len(component),
                    "flux": fluxes.sum(),
                },
                **{
                    "x": np.average(xs, weights=fluxes),
                    "y": np.average(ys, weights=fluxes),
                },
                "n_targets": len({row["objid"] for row in matches}),
                "foundid": min((row["foundid"] for row in matches), default=None),
            }
        )
    return [source for source in sources if source["n_pixels"] >= 3]


def stack_cutouts(
    members: list[dict], exposures: dict[int, np.ndarray], side: int
) -> np.ndarray:
    """Median-stack the members' cutouts after Sun alignment, sky subtraction and zeropoint scaling."""
    half_side, images = side // 2, []
    v, u = np.indices((side, side)) - half_side
    for row in members:
        pixels = exposures[row["expid"]]
        angle = np.radians(row["sun_pa_deg"])
        resampled = np.zeros((side, side))
        x, y = row["x"] - u * np.sin(angle) - v * np.cos(angle), row["y"] + u * np.cos(
            angle
        ) - v * np.sin(angle)
        for px, py in itertools.product(
            *(
                (np.floor(coord).astype(int), np.floor(coord).astype(int) + 1)
                for coord in (x, y)
            )
        ):
            in_cutout = (
                np.maximum(
                    abs(px - np.floor(row["x"] + 0.5)),
                    abs(py - np.floor(row["y"] + 0.5)),
                )
                <= half_side
            )
            in_bounds = (
                in_cutout
                & (px >= 0)
                & (py >= 0)
                & (px < pixels.shape[1])
                & (py < pixels.shape[0])
            )
            weight = (1 - abs(x - px)) * (1 - abs(y - py))
            resampled += np.where(
                weight < 1e-9,
                0,
                weight
                * np.where(in_bounds, pixels[py * in_bounds, px * in_bounds], np.nan),
            )
        images.append(resampled)
    scales = np.array([10 ** (0.4 * (25 - row["zeropoint"])) for row in members])[
        :, None, None
    ]
    with warnings.catch_warnings(action="ignore", category=RuntimeWarning):
        return np.nanmedian(
            (images - np.nanmedian(images, axis=(1, 2), keepdims=True)) * scales, axis=0
        )


def find_best_frequency(
    times: list[float], values: list[float], errors: list[float]
) -> dict:
    """Find the periodogram peak by running a separate weighted least-squares fit at every trial frequency."""
    frequencies = np.linspace(0.5, 12, 5751)
    inv_errors = 1 / np.array(errors)
    if min(values) == max(values):
        return {"frequency": 0.5, "period_hours": 96.0, "power": 0.0}
    centred = inv_errors * (values - np.average(values, weights=inv_errors**2))
    powers = []
    for chunk in np.array_split(frequencies, 50):
        phases = 2 * np.pi * np.outer(chunk, np.array(times) - min(times))
        design = (
            np.stack([np.ones_like(phases), np.cos(phases), np.sin(phases)], axis=2)
            * inv_errors[:, None]
        )
        basis, singular_values, _ = np.linalg.svd(design, full_matrices=False)
        powers += (
            ((centred @ basis * (singular_values > 1e-6 * singular_values[:, :1])) ** 2)
            .sum(axis=1)
            .tolist()
        )
    powers = np.array(powers) / (centred @ centred)
    frequency = frequencies[np.argmax(powers >= powers.max() - 1e-9)]
    return {
        "frequency": frequency,
        "period_hours": 48 / frequency,
        "power": powers.max(),
    }


def compute_centroid(pixels: np.ndarray, x: float, y: float) -> tuple[float, float]:
    if np.isnan(pixels).all():
        return x, y
    signal = np.nan_to_num(pixels - np.nanmedian(pixels)).clip(0)
    ys, xs = np.indices(pixels.shape)
    for _ in range(20):
        weights = signal * np.exp(-((xs - x) ** 2 + (ys - y) ** 2) / 4.5)
        if weights.sum() >= 1e-9:
            x = float(np.average(xs, weights=weights))
            y = float(np.average(ys, weights=weights))
    return x, y


def sky_axes(ra_deg: float, dec_deg: float) -> np.ndarray:
    """Return the line-of-sight, east and north unit vectors at a sky position, as matrix rows."""
    ra, dec = np.radians([ra_deg, dec_deg])
    centre = [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)]
    east = [-np.sin(ra), np.cos(ra), 0]
    return np.array([centre, east, np.cross(centre, east)])


def union_area(footprints: list[tuple[float, float, float]], steps: int = 150) -> float:
    """Return the area in square degrees covered by (ra, dec, half side) squares, counting overlaps once."""
    axes = np.array([sky_axes(ra, dec) for ra, dec, _ in footprints])
    half_sides = np.radians([half_side for *_, half_side in footprints])
    grid = (np.indices((steps, steps)).reshape(2, -1) + 0.5) / steps * 2 - 1
    area = 0.0
    for index, (basis, half_side) in enumerate(zip(axes, half_sides)):
        local_points = np.vstack([np.ones(steps**2), half_side * grid])
        cell_areas = (
            np.degrees(2 * half_side / steps) ** 2
            / np.linalg.norm(local_points, axis=0) ** 3
        )
        is_near = np.linalg.norm(axes[:, 0] - basis[0], axis=1) <= 1.5 * (
            half_sides + half_side
        )
        for other_index in np.flatnonzero(is_near[:index]):
            depth, xi, eta = axes[other_index] @ basis.T @ local_points
            cell_areas[
                np.maximum(abs(xi), abs(eta)) <= half_sides[other_index] * depth
            ] = 0
        area += cell_areas.sum()
    return area


def roc_auc(labels: list[int], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (
        float(np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) + 1) / 2
    )
