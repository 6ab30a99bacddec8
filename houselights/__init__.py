"""PySpark analytics and data integrity jobs for a live-events business."""

__version__ = "0.1.0"
