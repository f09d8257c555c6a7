"""Reports on service operations, revenue assurance, tariffs and traffic."""
