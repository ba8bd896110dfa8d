"""Jobs for property crime by place of occurrence. The source schema differs each year."""
