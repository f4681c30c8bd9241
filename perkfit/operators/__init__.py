"""DataFrame operators of the segmentation, from raw tables to reports."""
