"""Test suite for ledgerloom."""

import os

# The test matrices are small, so extra NumPy threads would only compete with Spark for CPU cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
