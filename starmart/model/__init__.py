"""Table definitions: column types, defaults and constraints for the sources and the star schema."""
