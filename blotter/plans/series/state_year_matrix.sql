-- needs: state_series
SELECT * EXCLUDE (whole), whole AS total_crimes
FROM (SELECT state_key, 'y' || year AS heading, total_crimes,
             sum(total_crimes) OVER (PARTITION BY state_key) AS whole
      FROM state_series)
PIVOT (sum(total_crimes) FOR heading IN (
    'y2001', 'y2002', 'y2003', 'y2004', 'y2005', 'y2006', 'y2007',
    'y2008', 'y2009', 'y2010', 'y2011', 'y2012', 'y2013', 'y2014'
))
