"""Football domain logic, implemented as DataFrame transformations."""
