"""Fallback for reports whose star schema fails the quality gate."""

import logging

from starmill.operators.frames import empty_frame
from starmill.quality.gate import QualityError
from starmill.retail.star import (
    ROW_WEIGHT_COLUMN,
    LAST_KEYS,
    StarSchema,
    get_rejected_star,
)

logger = logging.getLogger(__name__)


def fall_back_to_empty_star(error: QualityError) -> StarSchema:
    """Log the quality error and return an empty star schema, so reports have no rows but keep their columns."""
    logger.error("The quality gate refused the star schema: %s", error)
    tables = (
        table.drop(ROW_WEIGHT_COLUMN, LAST_KEYS) for table in get_rejected_star(error)
    )
    return StarSchema._make(
        empty_frame(table.sparkSession, table.schema) for table in tables
    )
