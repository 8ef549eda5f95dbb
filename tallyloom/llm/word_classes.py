"""Small lexicons used as PII tagger features, for word classes that word shape alone cannot distinguish."""

# Common given names in several languages, excluding those that are also ordinary words.
GIVEN_NAMES = """
    aaron abdul adam ahmed aisha alejandro alex alexander ali alice amanda amit amy ana andrea andreas andrew angela
    anna anne anthony antonio ashley barbara ben benjamin bob brian camille carlos carmen carol catherine charles
    charlotte chris christine christopher claire claudia daniel david deborah diego dmitri donald edward elena
    elizabeth emily emma eric eva fatima felix fernando francisco françois gabriel gary george giovanni giulia
    hannah hans hassan heather helen henry hiroshi ibrahim isabel isabelle ivan jack jacob jacques james jan jane
    jason javier jean jeffrey jennifer jessica joe johan john jonathan jorge jose josé joseph joshua juan julia
    julie jürgen karen karl kate katherine kenneth kevin klaus lars laura linda lisa louis lucas lucia lucy luis
    manuel marco margaret maria maría marie mario marta martin mary matthew mehmet melissa michael michel michelle
    miguel mike mohamed mohammed monika muhammad nancy natalia nathan nicholas nicolas nicole olga oliver olivia
    omar pablo patricia patrick paul paula pedro peter philippe pierre priya rachel rafael rahul raj rebecca richard
    robert roberto ronald ruth ryan sabine sam samuel sandra sara sarah scott sergei sharon simon sofia sophie
    stefan stephanie stephen steve steven susan thomas timothy tom ursula wei william wolfgang yuki
""".split()

WORD_CLASSES = {
    "given": GIVEN_NAMES,
    "title": "mr mrs ms mx dr prof herr frau madame monsieur mme señor señora sra".split(),
    "particle": "van von de da del di bin".split(),
    "role": """customer customers client user users reader readers member members friend friends colleague colleagues
        team all sir madam guest student students parent parents applicant subscriber editor manager valued hiring
        everyone support""".split(),
    "month": """january february march april may june july august september october november december
        feb mar apr jun jul aug sep sept oct nov dec""".split(),
    "street": "street st avenue ave road rd lane ln drive boulevard blvd court way place square terrace".split(),
    "street_first": "rue calle avenida via rua".split(),
    "place_first": "san santa saint fort port lake mount new".split(),
    "body": """university college school institute hospital museum library church bank company corporation inc ltd gmbh
        group foundation center centre park station airport bridge hotel county city island award prize""".split(),
    "when": "in since by until during before after".split(),
    "birth": "born dob birth birthday birthdate geboren né née nacido nacida".split(),
    "secret": "token password passwd secret key apikey api_key access_token bearer".split(),
    "digest": "md5 md5sum sha1 sha-1 sha256 sha-256 checksum sum hash digest commit etag revision".split(),
    "phone": "phone tel telephone telefon mobile cell fax call".split(),
}
