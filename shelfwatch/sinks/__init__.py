"""Writers for formats that Spark does not support natively."""
