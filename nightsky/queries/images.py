"""Queries for cutouts, stacks and pixel-level measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightsky.operators import background, cutouts, distortion, extraction, stacks
from nightsky.plans import images, measure, publish
from nightsky.queries.inputs import create_scratch_catalog, tables
from nightsky.sources.schemas import STACK_KEY
from nightsky.sources.scratch import materialize
from nightsky.sources.tables import read_table


def cutout_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a 15x15 pixel cutout around each detection from the tiled exposures."""
    catalog = create_scratch_catalog(spark, folder, "detections")
    stored_cutouts = images.cut_out(
        catalog, read_table(spark, folder, "image_tiles"), force=True
    )
    return stored_cutouts.select("foundid", "nightid", "target_x", "target_y", "pixels")


def cutout_reproject(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject each cutout so that the target is centred and the Sun is to the right."""
    return images.project(
        create_scratch_catalog(spark, folder, "cutouts", "detections"), force=True
    )


def camera_distortion(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each camera's radial distortion from the target positions in its raw cutouts."""
    inputs = tables(
        spark, folder, "raw_cutouts", "detections", "exposure_cameras", "cameras"
    )
    return distortion.fit_distortions(*inputs)


def distortion_reproject(spark: SparkSession, folder: str) -> DataFrame:
    """Align each stored or raw cutout with the Sun, conserving flux and correcting for camera distortion."""
    inputs = tables(
        spark,
        folder,
        "cutouts",
        "raw_cutouts",
        "detections",
        "exposures",
        "exposure_cameras",
    )
    return distortion.undistorted_images(
        *inputs, materialize(camera_distortion(spark, folder))
    )


def nightly_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the images of each target, night and band into a single image."""
    stored_stacks = images.stack(
        create_scratch_catalog(spark, folder, "cutouts", "detections"), force=True
    )
    return stored_stacks.select(*STACK_KEY, "members", "pixels")


def stack_preview(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Publish a 5x5 pixel, 8-bit preview of each nightly stack to `destination` and read the previews back."""
    catalog = create_scratch_catalog(spark, folder, "cutouts", "detections")
    publish.set_destination(catalog, destination)
    images.rebuild_previews(catalog)
    publish.publish_previews(catalog)
    return catalog.site.read("previews").select(*STACK_KEY, "levels")


def aperture_photometry(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each target's brightness in a circular aperture, subtracting the local sky background."""
    photometry = measure.measure(
        create_scratch_catalog(spark, folder, "cutouts", "detections"), force=True
    )
    return photometry.select("foundid", "sky", "flux", "flux_err", "mag", "mag_err")


def stack_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the target's recent baseline image from each nightly stack to reveal outbursts."""
    nights, *inputs = tables(spark, folder, "nights", "cutouts", "detections")
    return stacks.compute_stack_differences(
        stacks.build_nightly_stacks(*inputs), nights
    )


def coma_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the radial brightness profile of each stacked target."""
    return stacks.compute_coma_profiles(
        stacks.build_nightly_stacks(*tables(spark, folder, "cutouts", "detections"))
    )


def centroid_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each target's centroid and positional offset within its cutout."""
    offsets = cutouts.centroid_offsets(*tables(spark, folder, "cutouts"))
    return offsets.select("foundid", "centre_x", "centre_y", "offset_px")


def exposure_background(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each exposure's sky background level and noise."""
    return background.estimate_exposure_background(
        *tables(spark, folder, "image_tiles")
    )


def source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all sources from the fetched exposures and cross-match them with the predicted targets."""
    return extraction.build_source_catalog(
        *tables(spark, folder, "image_tiles", "detections")
    )
