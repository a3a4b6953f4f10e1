"""DataFrame -> DataFrame transformations. None collects feed rows to the driver."""
