-- Shared views for the corrected profile: cleaned rows, complete records and incomplete ones.
WITH cbase AS MATERIALIZED (
  SELECT 1 AS FILE_NAME, row_no AS ROW_NO, CASE WHEN (name1 IS NULL OR upper(regexp_replace(name1, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(name1)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) = '' THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(name1)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) END AS ENTITY, CASE WHEN (address1 IS NULL OR upper(regexp_replace(address1, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(address1)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) = '' THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(address1)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) END AS ADDRESS, CASE WHEN (city1 IS NULL OR upper(regexp_replace(city1, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(city1)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) = '' THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(city1)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) END AS CITY, CASE WHEN (zip1 IS NULL OR upper(regexp_replace(zip1, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR regexp_extract(zip1, '([0-9]+)', 1) = '' THEN NULL ELSE lpad(regexp_extract(zip1, '([0-9]+)', 1), 5, '0') END AS ZIPCODE FROM feed_one
  UNION ALL
  SELECT 2 AS FILE_NAME, row_no AS ROW_NO, CASE WHEN (name2 IS NULL OR upper(regexp_replace(name2, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(name2)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) = '' THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(name2)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) END AS ENTITY, CASE WHEN (address2 IS NULL OR upper(regexp_replace(address2, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(address2)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) = '' THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(address2)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) END AS ADDRESS, CASE WHEN (city2 IS NULL OR upper(regexp_replace(city2, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(city2)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) = '' THEN NULL ELSE trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(city2)), '[ \t\n\x0B\f\r\xA0/-]', ' ', 'g'), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) END AS CITY, CASE WHEN (zip2 IS NULL OR upper(regexp_replace(zip2, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g')) IN ('', 'NAN')) OR regexp_extract(zip2, '([0-9]+)', 1) = '' THEN NULL ELSE lpad(regexp_extract(zip2, '([0-9]+)', 1), 5, '0') END AS ZIPCODE FROM feed_two
),
cstripped AS (
  SELECT *, regexp_replace(ENTITY, '^(.*?\S)(?:\s+(?:INCORPORATED|CORPORATION|CORP|INC|LLC|LTD|CO))+$', '\1') AS _stripped,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(ADDRESS, '\bRD\b', 'ROAD', 'g'), '\bSTE\b', 'SUITE', 'g'), '\bSTE(\d+)\b', 'SUITE \1', 'g'), '\bSUITE\s*(\d+)\b', 'SUITE \1', 'g'), '\bDR\b', 'DRIVE', 'g'), '\b(ST|STE|STR)\b', 'STREET', 'g'), '\b(AV|AVE|AVENU)\b', 'AVENUE', 'g'), '\bBLVD\b', 'BOULEVARD', 'g'), '\bBLVD(\d+)\b', 'BOULEVARD \1', 'g'), '\bBLVD(\S+)\b', 'BOULEVARD \1', 'g'), '(\S*?)BLVD', '\1 BOULEVARD', 'g'), '\b(HWY|HIGHWY|HGHWY|HWYUS|HWYY|HWYS|USHWY|HWYHWY|KHWY)\b', 'HIGHWAY', 'g'), '\bHWY(\d+)\b', 'HIGHWAY \1', 'g'), '\bNHWY\b', 'N HIGHWAY', 'g'), '\bSHWY\b', 'S HIGHWAY', 'g'), '\bWHWY\b', 'W HIGHWAY', 'g'), '\bEHWY\b', 'E HIGHWAY', 'g'), '\bTHWY\b', 'T HIGHWAY', 'g'), '\bMILITARYHWY\b', 'MILITARY HIGHWAY', 'g'), '\bFEDERALHWY\b', 'FEDERAL HIGHWAY', 'g'), '\bNCHWY\b', 'NC HIGHWAY', 'g'), '(\d+)\s*HWY\b', '\1 HIGHWAY', 'g'), '\bHWY(\d+[A-Za-z]?)\b', 'HIGHWAY \1', 'g'), '\bHWYUNIT\b', 'HIGHWAY UNIT', 'g'), '\bN\b', 'NORTH', 'g'), '\bS\b', 'SOUTH', 'g'), '\bE\b', 'EAST', 'g'), '\bW\b', 'WEST', 'g'), '\bNE\b', 'NORTH EAST', 'g'), '\bSE\b', 'SOUTH EAST', 'g'), '\bNW\b', 'NORTH WEST', 'g'), '\bSW\b', 'SOUTH WEST', 'g'), '\bCIR\b', 'CIRCLE', 'g'), '\bEST\b', 'ESTATE', 'g'), '\b(PKWY|PKY|PKWAY|PWY)\b', 'PARKWAY', 'g'), '\b(FWY|FRWY)\b', 'FREEWAY', 'g'), '\bLK\b', 'LAKE', 'g'), '\bLN\b', 'LANE', 'g'), '\bMT\b', 'MOUNT', 'g'), '\bPT\b', 'POINT', 'g'), '\bWY\b', 'WAY', 'g') AS CLEAN_ADDRESS
  FROM cbase
),
cbranded AS (
  SELECT *, CASE
    WHEN (regexp_matches(_stripped, '^SUBWAY\b')) THEN 'SUBWAY'
    WHEN (regexp_matches(_stripped, '^WALMART\b')) OR (regexp_matches(_stripped, '^WAL\ MART\b')) THEN 'WALMART'
    WHEN (regexp_matches(_stripped, '^HOLIDAY\ INN\ EXPRESS\b')) THEN 'HOLIDAY INN EXPRESS'
    WHEN (regexp_matches(_stripped, '^HOLIDAY\ INN\b')) THEN 'HOLIDAY INN'
    ELSE _stripped END AS _branded FROM cstripped
),
corrected AS MATERIALIZED (
  SELECT FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE, CLEAN_ADDRESS, CASE
    WHEN (regexp_matches(_branded, '\bDUNKIN\ DO\b')) OR (regexp_matches(_branded, '\bDUNKIN\ DU\b')) OR (regexp_matches(_branded, '^DUNKIN\b')) THEN 'DUNKIN DONUTS'
    WHEN (regexp_matches(_branded, '\bPIZZA\ HUT\b')) THEN 'PIZZA HUT'
    WHEN (regexp_matches(_branded, '\bMCDONALDS\b')) OR (regexp_matches(_branded, '\bMC\ DONALDS\b')) THEN 'MCDONALDS'
    WHEN (regexp_matches(_branded, '\bDOMINOS\b')) THEN 'DOMINOS PIZZA'
    WHEN (regexp_matches(_branded, '\bBURGER\ KING\b')) THEN 'BURGER KING'
    WHEN (regexp_matches(_branded, '\bWENDYS\b') AND regexp_matches(_branded, '\bDBA\b')) THEN 'WENDYS'
    WHEN (regexp_matches(_branded, '\bKENTUCKY\ FRIED\ CHICKEN\b')) OR (regexp_matches(_branded, '\bKFC\b')) THEN 'KENTUCKY FRIED CHICKEN'
    WHEN (regexp_matches(_branded, '\bPAPA\ JOHNS\ PIZZA\b')) THEN 'PAPA JOHNS PIZZA'
    WHEN (regexp_matches(_branded, '\bDAIRY\ QUEEN\b')) THEN 'DAIRY QUEEN'
    WHEN (regexp_matches(_branded, '\bCHICK\ FIL\ A\b')) THEN 'CHICK FIL A'
    WHEN (regexp_matches(_branded, '\bARBYS\b')) THEN 'ARBYS'
    WHEN (regexp_matches(_branded, '\bAPPLEBEES\ NEIGHBORHOOD\b')) THEN 'APPLEBEES NEIGHBORHOOD GRILL AND BAR'
    WHEN (regexp_matches(_branded, '\bJIMMY\ JOHNS\b')) THEN 'JIMMY JOHNS'
    WHEN (regexp_matches(_branded, '\bUS\ PROTECT\b')) OR (regexp_matches(_branded, '\bUSPROTECT\b')) OR (regexp_matches(_branded, '^U\ S\ PROTECT\b')) THEN 'US PROTECT'
    WHEN (regexp_matches(_branded, '\bUNITED\ STATES\ POSTAL\ SERVICE\b')) OR (regexp_matches(_branded, '\bUS\ POSTAL\ SERVICE\b')) OR (regexp_matches(_branded, '^USPS\b')) THEN 'UNITED STATES POSTAL SERVICE'
    WHEN (regexp_matches(_branded, '\bRIO\ FRESH\b')) THEN 'RIO FRESH PRODUCE'
    WHEN (regexp_matches(_branded, '\bFRONTERA\ PRODUCE\b')) THEN 'FRONTERA PRODUCE'
    WHEN (regexp_matches(_branded, '\bSLM\ TRANS\b')) THEN 'SLM TRANS'
    WHEN (regexp_matches(_branded, '\bUNITED\ AIRLINES\b')) THEN 'UNITED AIRLINES'
    WHEN (regexp_matches(_branded, '\bGENERAL\ MOTORS\b')) THEN 'GENERAL MOTORS'
    WHEN (regexp_matches(_branded, '\bCVS\b')) THEN 'CVS PHARMACY'
    WHEN (regexp_matches(_branded, '\bWALGREENS\b')) THEN 'WALGREENS PHARMACY'
    WHEN (regexp_matches(_branded, '\b7\ ELEVEN\b')) THEN '7 ELEVEN'
    WHEN (regexp_matches(_branded, '\bQUALITY\ INN\b')) THEN 'QUALITY INN'
    WHEN (regexp_matches(_branded, '\bOUTBACK\ STEAKHOUSE\b')) THEN 'OUTBACK STEAKHOUSE'
    WHEN (regexp_matches(_branded, '\bSUPER\ 8\ MOTEL\b')) THEN 'SUPER 8 MOTEL'
    WHEN (regexp_matches(_branded, '\bIHOP\b')) OR (regexp_matches(_branded, '\bINTERNATIONAL\ HOUSE\ OF\ PANCAKES\b')) THEN 'INTERNATIONAL HOUSE OF PANCAKES'
    WHEN (regexp_matches(_branded, '\bSONIC\ DRIVE\ IN\b')) THEN 'SONIC DRIVE IN'
    WHEN (regexp_matches(_branded, '\bDENNYS\b')) THEN 'DENNYS'
    WHEN (regexp_matches(_branded, '\bJERSEY\ MIKES\ SUBS\b')) THEN 'JERSEY MIKES SUBS'
    WHEN (regexp_matches(_branded, '\bLITTLE\ CAESARS\b')) THEN 'LITTLE CAESARS'
    WHEN (regexp_matches(_branded, '\bZAXBYS\b')) THEN 'ZAXBYS'
    WHEN (regexp_matches(_branded, '\bMOES\ SOUTHWEST\ GRILL\b')) THEN 'MOES SOUTHWEST GRILL'
    WHEN (regexp_matches(_branded, '\bBEEF\ O\ BRADYS\b')) THEN 'BEEF O''BRADYS'
    WHEN (regexp_matches(_branded, '\bHUDDLE\ HOUSE\b')) THEN 'HUDDLE HOUSE'
    WHEN (regexp_matches(_branded, '\bBLAZE\ PIZZA\b')) THEN 'BLAZE PIZZA'
    ELSE _branded END AS CLEAN_ENTITY
  FROM cbranded
),
records AS (
  SELECT FILE_NAME, ROW_NO, CLEAN_ENTITY AS ENTITY, CLEAN_ADDRESS AS ADDRESS, CITY, ZIPCODE FROM corrected
  WHERE CLEAN_ENTITY IS NOT NULL AND CLEAN_ADDRESS IS NOT NULL AND CITY IS NOT NULL AND ZIPCODE IS NOT NULL
)
