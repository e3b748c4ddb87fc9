"""Job metrics reporting through the ``starblend`` logger."""

import logging

logger = logging.getLogger("starblend")


def log_metrics(subject: str, **figures: object) -> None:
    """Log metrics on one line and expose them to handlers as the log record's ``figures``."""
    formatted = ", ".join(f"{name}={value}" for name, value in figures.items())
    logger.info(
        "%s: %s", subject, formatted, extra={"subject": subject, "figures": figures}
    )
