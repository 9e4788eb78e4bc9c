"""Spark jobs for public-procurement release data.

Releases in the Open Contracting form are flattened into an award table and an
item table, and the spending questions a procurement dashboard asks are answered
as DataFrame operations that run unchanged on a laptop or a cluster.
"""

__version__ = "0.1.0"
