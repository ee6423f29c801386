from tests.comparison import sorted_rows
from winnowry.operators import overlays
from winnowry.operators.boxes import count_overlay_uses
from winnowry.sources.tables import SCHEMAS


def test_prefilter_keeps_only_images_referenced_as_overlays(spark, no_broadcasts):
    overlay_ids = [7] * 150 + [9, 9, 999] + [None] * 47
    rows = [
        (image_id, 1, 1, overlay_id, bytes(3))
        for image_id, overlay_id in enumerate(overlay_ids)
    ]
    images_df = spark.createDataFrame(rows, SCHEMAS["images"])
    usage_counts = count_overlay_uses(images_df)
    assert sorted_rows(usage_counts) == [(7, 150), (9, 2), (999, 1)]
    assert sorted_rows(
        overlays._prefilter_overlays(images_df, usage_counts), "overlay_id"
    ) == [(7,), (9,)]
