"""tenantlake: Spark jobs over multi-tenant platform data.

The library reads snapshots of a platform's organizations, spaces, users,
role grants, service catalog, domains, routes, audit log and captured API
calls, and answers listing, visibility, filtering, paging, sampling, bulk
change, purge, generation and latency-report questions as DataFrame plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
