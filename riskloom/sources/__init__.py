"""Data I/O: table schemas, input directories, the study's table store and published outputs."""
